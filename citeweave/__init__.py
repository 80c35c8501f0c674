"""Citation-graph analytics on Apache Spark.

The core metric is triadic closure: when a paper cites another, how often does it also cite a third
paper that cites the same one? Such a citation is called *closed*. The package also loads
bibliographic dumps, maintains a keyed paper table and analyses the citation graph.
"""

from citeweave.operators.graph import CitationGraph

__all__ = ["CitationGraph"]
__version__ = "0.1.0"
