"""Incrementally scan every file version for secrets, deduplicating by content hash.

Most versions in a history duplicate earlier content. Content is therefore keyed by its SHA-256,
and a ledger tracks which rule versions have been applied to each such *blob*. The ledger stores
only offsets, never the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadledger.llm.corpus import extract_matches, text_or_empty
from squadledger.llm.execution import is_broadcastable, materialize_table
from squadledger.llm.secret_rules import DEFAULT_RULES, SecretRule
from squadledger.locations import Folder
from squadledger.operators.joins import join_lookup

_FINDINGS_SCHEMA = "array<struct<start:long,end:long,kind:string,rule_version:string>>"
_LEDGER_SCHEMA = (
    f"blob binary, rule_versions array<string>, findings {_FINDINGS_SCHEMA}"
)


def scan_versions(
    versions: DataFrame,
    path_columns: Sequence[str],
    ledger_dir: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger and return ``path``, ``blob`` and ``findings`` for each input row.

    ``versions`` has one ``text`` per version, and ``path`` is a struct of its ``path_columns``,
    such as file and commit. Each finding has a ``kind`` and zero-based code point offsets ``start``
    and ``end`` (exclusive). Findings are sorted by start, then by the order of ``rules``; findings
    from different rules may overlap. Null and empty texts map to the same blob. Duplicate rows are
    allowed.

    The ledger is append-only, and each row records a scan together with its findings. A failed run
    therefore leaves a valid ledger, and the next run completes the pending scans.
    """
    contents = versions.select(
        F.struct(*path_columns).alias("path"),
        F.unhex(F.sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty().alias("text"),
    )
    spark = versions.sparkSession
    rules = list(dict.fromkeys(rules))
    paths = materialize_table(contents.drop("text"))
    pending = materialize_table(
        _find_pending_scans(paths, read_ledger(spark, ledger_dir), rules)
    )
    if n_pending := pending.count():
        # When few blobs are pending, filter out already scanned texts before the shuffle.
        if 2 * n_pending < paths.count() and is_broadcastable(pending):
            pending_hashes = F.broadcast(
                pending.select(F.xxhash64("blob").alias("due"))
            )
            contents = contents.join(
                pending_hashes, F.xxhash64("blob") == F.col("due"), "left_semi"
            )
        blobs = contents.drop("path").dropDuplicates(["blob"]).join(pending, "blob")
        _scan_blobs(blobs, rules).write.mode("append").parquet(ledger_dir)

    path_findings = join_lookup(
        paths, _current_findings(read_ledger(spark, ledger_dir), rules), ["blob"]
    )
    return path_findings.withColumn(
        "findings", F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read each scan's ``blob``, ``rule_versions`` and ``findings``; empty before the first run."""
    if not Folder(spark, ledger_dir).names("part-"):
        return spark.range(0).select(
            F.inline(F.array().cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_dir)


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules])


def _find_pending_scans(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return the blobs that need scanning, each with the ``rule_versions`` not yet applied."""
    scanned = ledger.groupBy("blob").agg(
        F.flatten(F.collect_list("rule_versions")).alias("seen")
    )
    missing = F.coalesce(
        F.array_except(_rule_versions(rules), "seen"), _rule_versions(rules)
    )
    blobs = paths.select("blob").distinct().join(scanned, "blob", "left")
    return blobs.select("blob", missing.alias("rule_versions")).filter(
        F.size("rule_versions") > 0
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan the blobs and return their ledger rows.

    Spark's regex extraction gives no offsets, so they are derived from a running sum of lengths.
    """
    steps = F.inline_outer(F.flatten(F.array_compact(F.array(*map(_steps, rules)))))
    end = F.sum("step").over(
        Window.partitionBy("blob", "rule_version").orderBy("number")
    )
    with_offsets = blobs.select("blob", "rule_versions", steps).withColumn("end", end)
    start = (F.col("end") - F.col("span_length")).alias("start")
    finding = F.when(F.col("is_secret"), F.struct(start, "end", "kind", "rule_version"))
    return with_offsets.groupBy("blob", "rule_versions").agg(
        F.collect_list(finding).alias("findings")
    )


def _steps(rule: SecretRule) -> Column:
    """Return a pending rule's matches, each with its end offset relative to the previous end."""
    matches = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        extract_matches("text", rule.pattern).alias("match"),
        extract_matches("text", rule.pattern, rule.group).alias("secret"),
    )

    def build_step(entry: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(entry["gap"]) + F.length(entry["match"])).alias("step"),
            F.length(entry["match" if rule.whole_match else "secret"]).alias(
                "span_length"
            ),
            (F.length(entry["secret"]) >= rule.min_length).alias("is_secret"),
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & F.col("text").rlike(rule.pattern), F.transform(matches, build_step)
    )


def _current_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's findings for ``rules``, ignoring retired rule versions in the ledger."""
    findings = ledger.select("blob", F.explode("findings").alias("finding"))
    rule_position = F.array_position(
        _rule_versions(rules), F.col("finding.rule_version")
    )
    sorted_findings = F.sort_array(
        F.collect_set(F.struct("finding.start", rule_position, "finding"))
    )
    return (
        findings.filter(rule_position > 0)
        .groupBy("blob")
        .agg(sorted_findings["finding"].alias("findings"))
    )
