"""Incremental secret scanning over all versions of all files, with a ledger of completed scans.

Every file version is content-addressed by its SHA-256. The ledger records which rule versions have been run on
each blob and their findings. A scan evaluates only the missing (blob, rule version) pairs, then joins the
findings back to every path that contains the blob. The ledger stores positions, never the secrets.
"""

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.rows import (
    wrap_row,
    prefiltered_join,
    join_salted_groups,
    unwrap_row,
    used_salts,
    with_salt,
)
from citeweave.sources import filesystem
from citeweave.sources.scratch import WorkingTable, materialize

_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_MATCH_MARKER = "\uffff"
_CHARS_FOLDING_TO_ASCII = "\N{KELVIN SIGN}\N{LATIN SMALL LETTER LONG S}"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The pattern uses RE2 syntax. Non-ASCII letters never match ASCII ones, in character classes or by case folding.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger, which changes whenever its definition does."""
        definition = f"{self.group}:{self.min_length}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"

    def spans(self, texts: pa.Array) -> Iterator[list[tuple[int, int]]]:
        """Yield the start and exclusive end of every full match in each text, in code points.

        RE2 never backtracks, but Arrow only reports the first match. As a workaround, insert markers around every
        match and a copy of its capture group, then derive the spans from the lengths between the markers.
        """
        sanitized = pc.replace_substring_regex(
            texts,
            f"[{_MATCH_MARKER}{_CHARS_FOLDING_TO_ASCII}]",
            "\N{REPLACEMENT CHARACTER}",
        )
        for marked in pc.replace_substring_regex(
            sanitized,
            self.pattern,
            rf"{_MATCH_MARKER}\0{_MATCH_MARKER}\{self.group}{_MATCH_MARKER}",
        ):
            lengths = list(map(len, marked.as_py().split(_MATCH_MARKER)))
            spans = []
            end = 0
            for gap_len, match_len, group_len in zip(
                lengths[::3], lengths[1::3], lengths[2::3]
            ):
                end += gap_len + match_len
                if group_len >= self.min_length:
                    spans.append((end - match_len, end))
            yield spans


# Generic secret patterns: assignments to credential-like names, cloud access key ids, long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published credential formats: PEM private keys, JSON Web Tokens, prefixed API tokens, passwords in URLs.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("api_token", r"\b(?:gh[opsru]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,})"),
    Rule("url_password", r"://[^\s\v:/@]+:[^\s\v:/@]{3,}@"),
)


class BlobLedger:
    """A scan ledger in ``folder`` on shared storage. Each scan appends one entry, visible only once committed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def entries(self) -> DataFrame:
        """Read the committed entries as ``(blob, rules, findings)``, with one row per scan of a blob."""
        names = filesystem.list_names(self.spark, self.folder, "scan-*")
        scan_paths = [filesystem.join(self.folder, name) for name in names]
        committed_paths = [
            path
            for path in scan_paths
            if filesystem.exists(self.spark, filesystem.join(path, "_COMPLETE"))
        ]
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(*committed_paths)

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
        content_col: str = "text",
    ) -> DataFrame:
        """Update the ledger and return ``versions`` with ``content_col`` replaced by ``blob`` and ``findings``.

        The other columns, such as path and revision, identify each version's location; they may be null, and
        duplicate rows are preserved. Findings are ``(kind, start, end)``, sorted by start and then by the order of
        ``rules``. Findings from other rules or older rule versions remain in the ledger but are not reported.
        Null content is treated as the empty blob, and texts of any length are scanned in full. The two output columns
        overwrite input columns of the same name. Empty input returns no rows and writes no ledger entry.
        """
        text = F.coalesce(versions[content_col].cast("string"), F.lit(""))
        hashed = wrap_row(
            versions, text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob")
        )
        hashed = hashed.withColumn(
            "row", F.col("row").withField(f"`{content_col}`", F.lit(""))
        )
        hashed = hashed.withColumn("place", F.xxhash64(F.col("row").cast("string")))
        locations = materialize(with_salt(hashed.drop("text"), "place"))
        blobs = locations.groupBy("blob").agg(
            F.min("place").alias("place"), used_salts()
        )

        requested_rules = F.lit([rule.version for rule in rules]).cast("array<string>")
        missing_rules = F.coalesce(
            F.array_except(requested_rules, "rules"), requested_rules
        ).alias("rules")
        pending = WorkingTable(
            self._with_history(blobs)
            .select("blob", "place", missing_rules)
            .filter("size(rules) > 0")
        )
        if not pending.frame.isEmpty():
            # Include one location per blob in the join key so that its duplicates do not skew the shuffle.
            contents = prefiltered_join(
                hashed.select("blob", "place", "text"),
                pending.frame,
                "blob",
                "place",
                once=True,
            )
            self._record(
                contents.mapInArrow(partial(_apply_rules, rules), _LEDGER_SCHEMA)
            )
        pending.discard()

        blob_findings = self._with_history(blobs).select(
            "blob", "salts", _format_findings(rules).alias("findings")
        )
        results = join_salted_groups(locations, blob_findings, "blob").withColumn(
            "blob", F.lower(F.hex("blob"))
        )
        return unwrap_row(results, "blob", "findings").drop(content_col)

    def _with_history(self, blobs: DataFrame) -> DataFrame:
        agg_exprs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("rules", "findings")
        )
        return blobs.join(
            self.entries().groupBy("blob").agg(*agg_exprs), "blob", "left"
        )

    def _record(self, entries: DataFrame) -> None:
        folder = filesystem.join(self.folder, f"scan-{uuid.uuid4().hex}")
        entries.write.parquet(folder)
        filesystem.write_text(self.spark, filesystem.join(folder, "_COMPLETE"), "")


def _apply_rules(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run each blob's pending rules, computing spans only for the few texts that contain a match."""
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        row_indices = pc.list_parent_indices(batch["rules"])
        pending_versions = batch["rules"].flatten()
        for rule in rules:
            version = rule.version
            pending_rows = row_indices.filter(pc.equal(pending_versions, version))
            texts = (
                batch["text"]
                if len(pending_rows) == len(batch)
                else batch["text"].take(pending_rows)
            )
            has_match = pc.match_substring_regex(texts, rule.pattern)
            for row, spans in zip(
                pending_rows.filter(has_match).to_pylist(),
                rule.spans(texts.filter(has_match)),
            ):
                findings[row] += [(version, *span) for span in spans]
        yield batch.select(["blob", "rules"]).append_column(
            "findings", pa.array(findings, _FINDINGS_TYPE)
        )


def _format_findings(rules: Sequence[Rule]) -> Column:
    versions = F.lit([rule.version for rule in rules]).cast("array<string>")
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def to_sort_key(finding: Column) -> Column:
        rule_position = F.array_position(versions, finding["rule"]).cast("int")
        return F.struct(
            finding["start"].alias("start"),
            rule_position.alias("number"),
            finding["end"].alias("end"),
        )

    def to_output_struct(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["number"])
        return F.struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    active_findings = F.filter(
        F.transform("findings", to_sort_key), lambda finding: finding["number"] > 0
    )
    return F.transform(F.sort_array(active_findings), to_output_struct)
