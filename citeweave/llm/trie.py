"""Find word pairs at edit distance 1 by traversing a trie stored as an edge table.

A state ``(word, position, node, edits)`` means that the first ``position`` characters of a word reach a node with
0 or 1 edits. Each level joins the frontier of states to the outgoing edges of their nodes. A state that has used
its edit and ends on a terminal node has found a neighbour. Three optimizations keep the frontier small:

* Path compression merges single-child chains into one edge, so the number of levels depends on the branches along
  a path, not on word length. No pair is lost: two words diverge at a node, and the edit can always be placed there.
* Every word is indexed both forwards and reversed, and edits are only allowed in the second half of each (Mihov and
  Schulz, 2004). This avoids fan-out near the root, where every letter has an edge.
* Only deletions and substitutions with a smaller character are tried. The other edits follow by symmetry.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.rows import balanced_join
from citeweave.operators.ordering import add_row_index
from citeweave.sources.scratch import WorkingTable, materialize, temporary_tables

# A directed word is prefixed with a direction marker: '>' for forward, '<' for reversed.
_DIRECTED_WORDS_SQL = "explode(array('>' || word, '<' || reverse(word))) AS word"
_RESTORE_WORD_SQL = "IF(startswith({0}, '>'), substr({0}, 2), reverse(substr({0}, 2)))"

# Binary search for the length of the common prefix of two strings.
_COMMON_PREFIX_LENGTH_SQL = """aggregate(
    sequence(int(log2(length(prefix))), 0), 0,
    (known, bit) -> IF(left(prefix, known + (1 << bit)) = left(before, known + (1 << bit)), known + (1 << bit), known))
"""

# State transitions along an edge: a condition, and the resulting position, node and edits. The unread input is
# split into its first character (``letter``) and the rest (``after``), and the edge label into ``head`` and ``tail``.
_TRANSITIONS = {
    "match": (
        "head = letter AND startswith(after, tail)",
        "position + span, child, edits",
    ),
    "replace": (
        "may_edit AND head < letter AND startswith(after, tail)",
        "position + span, child, 1",
    ),
    "delete": (
        "may_edit AND head != letter AND startswith(after, label)",
        "position + span + 1, child, 1",
    ),
    "delete the last": (
        "may_edit AND head = letter AND after = ''",
        "position + 1, node, 1",
    ),
}
_STATE_EXPRS = (
    "ascii(substr(word, position + 1, 1)) AS letter",
    "substr(word, position + 2) AS after",
    "edits = 0 AND position > (length(word) - 1) DIV 2 AS may_edit",
)
_EDGE_EXPRS = (
    "ascii(label) AS head",
    "substr(label, 2) AS tail",
    "length(label) AS span",
)


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return one ``(word, other)`` row per unordered pair of the distinct ``words (word)`` at edit distance 1.

    An edit inserts, deletes or substitutes one code point. ``words`` should be a materialized table without nulls.
    """
    with temporary_tables() as temp_tables:
        directed_words = words.selectExpr(_DIRECTED_WORDS_SQL)
        nodes = build_trie_nodes(directed_words)
        final_states = _traverse_trie(
            directed_words, materialize(build_trie_edges(nodes))
        )
        matches = final_states.join(nodes.filter("is_word"), "node")
        pair_cols = [
            F.expr(_RESTORE_WORD_SQL.format(name)) for name in ("word", "prefix")
        ]
        pairs = WorkingTable(
            matches.select(
                F.least(*pair_cols).alias("word"), F.greatest(*pair_cols).alias("other")
            ).distinct()
        )
        temp_tables.remove(pairs)
    return pairs.frame


def build_trie_nodes(words: DataFrame) -> DataFrame:
    """Return ``(node, prefix, is_word, parent)`` for every word and branching prefix. The root is node 0.

    Every branching prefix is the common prefix of two adjacent words in sort order. Sorting the nodes puts them in
    preorder, where a node's common prefix with its predecessor is the prefix of its ``parent``.
    """
    leaves = words.selectExpr("word AS prefix")
    branches = _with_common_prefix(leaves).selectExpr("nvl(parent, '')", "false")
    prefixes = leaves.withColumn("is_word", F.lit(True)).union(branches)
    return _with_common_prefix(
        prefixes.groupBy("prefix").agg(F.max("is_word").alias("is_word"))
    )


def build_trie_edges(nodes: DataFrame) -> DataFrame:
    """Return the edges ``(node, depth, label, child)``, where ``depth`` is the length of the node's prefix."""
    children = nodes.selectExpr(
        "parent", "substr(prefix, length(parent) + 1) AS label", "node AS child"
    )
    edges = children.join(nodes.selectExpr("prefix AS parent", "node"), "parent")
    return edges.selectExpr("node", "length(parent) AS depth", "label", "child")


def _with_common_prefix(prefixes: DataFrame) -> DataFrame:
    """Index distinct prefixes in sort order, and add each row's common prefix with the previous row as ``parent``."""
    indexed = add_row_index(prefixes, ["prefix"], "node")
    with_previous = indexed.join(
        indexed.selectExpr("node + 1 AS node", "prefix AS before"), "node", "left"
    )
    parent = F.expr(
        f"IF(before IS NULL, NULL, left(prefix, {_COMMON_PREFIX_LENGTH_SQL}))"
    )
    return materialize(with_previous.withColumn("parent", parent).drop("before"))


def _traverse_trie(directed_words: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(word, node)`` for all states that consumed their whole word with exactly one edit."""
    frontier = directed_words.selectExpr(
        "word", "0 AS position", "0L AS node", "0 AS edits", "false AS is_read"
    )
    final_states = []
    while True:
        final_states.append(frontier.filter("is_read").select("word", "node"))
        states = frontier.filter("NOT is_read").selectExpr("*", *_STATE_EXPRS)
        num_states, min_position, max_position = states.selectExpr(
            "count(*)", "min(position)", "max(position)"
        ).first()
        if not num_states:
            return reduce(DataFrame.union, final_states)
        # After a deletion, the depth of a state's node is one less than its position.
        candidate_edges = edges.filter(
            F.col("depth").between(min_position - 1, max_position)
        ).selectExpr("*", *_EDGE_EXPRS)
        frontier = materialize(
            _advance_states(
                balanced_join(
                    states, candidate_edges, ["node"], ["word"], rows=num_states
                )
            )
        )


def _advance_states(state_edges: DataFrame) -> DataFrame:
    """Apply the transitions to states joined with their outgoing edges, dropping words consumed without an edit."""
    stack_args = ", ".join(
        f"{condition}, {next_state}" for condition, next_state in _TRANSITIONS.values()
    )
    applicable = state_edges.filter(
        " OR ".join(condition for condition, _ in _TRANSITIONS.values())
    )
    next_states = applicable.selectExpr(
        "word",
        f"stack({len(_TRANSITIONS)}, {stack_args}) AS (is_possible, position, node, edits)",
    )
    next_states = next_states.withColumn(
        "is_read", F.col("position") == F.length("word")
    )
    return next_states.filter("is_possible AND (edits = 1 OR NOT is_read)").drop(
        "is_possible"
    )
