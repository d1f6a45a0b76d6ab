"""Incremental scan of document versions for secrets.

Every version of a document is addressed by the SHA-256 of its text.  A ledger
records which rules, in which version, have been applied to which content, and
what they found.  A scan reads only pairs of content and rule version that the
ledger lacks, and the findings of a content are joined back to every path that
holds it.  Everything runs as DataFrame expressions.

Null texts count as empty.  Repeated rows and ids keep one result per row.  An
empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.llm.common import corpus_table, count_kind, running_totals, spans_as_text, stored
from smogline.session import path_exists, work_folder


class Rule(NamedTuple):
    """A pattern for one kind of secret.  ``group`` of a match must have
    ``min_chars`` characters; shorter matches are dropped after matching."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    Rule("assign", 1,
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    # A run of the class is one match, so asking for its length in the pattern
    # keeps the same matches as dropping short ones later.
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("repo_token", 1, r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES

SCANS = "array<struct<kind:string,version:int,spans:array<struct<start:bigint,end:bigint>>>>"


def spans_of(matches: Column, text: Column, rule: Rule) -> Column:
    """Start and end of each match in code points, end exclusive.

    ``matches`` holds the texts of all matches; the pieces between them come
    from splitting at the same pattern, and lengths add up to positions."""
    gaps = F.transform(F.split(text, rule.pattern, -1), lambda s: F.char_length(s).cast("long"))
    sizes = F.transform(matches, lambda m: F.char_length(m).cast("long"))
    steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(sizes)), sizes, lambda gap, size: gap + size)
    spans = F.zip_with(
        F.arrays_zip(running_totals(steps).alias("before"), gaps.alias("gap")), matches,
        lambda at, m: F.struct(
            (at["before"] + at["gap"]).alias("start"),
            (at["before"] + at["gap"] + F.char_length(m)).alias("end"),
            (F.char_length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.min_chars).alias("valid"),
        ),
    )
    kept = F.filter(spans, lambda s: s["valid"])
    return F.transform(kept, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows for ``versions`` (``path``, ``text``).

    Returns ``blob_id`` and ``scans``: for each rule version applied now, the
    spans it found (often none).  Contents whose rules are all in ``ledger``
    are left out.  One path stands for all that share a content, chosen from
    ids and addresses alone, so each distinct text is scanned once."""
    addressed = versions.select("path", content_address(F.col("text")).alias("blob_id"), "text")
    chosen = addressed.groupBy("blob_id").agg(F.min("path").alias("chosen_path"))
    if ledger is None:
        todo = chosen.withColumn("seen", F.array().cast("array<string>"))
    else:
        rule_names = [f"{r.kind}@{r.version}" for r in rules]
        seen = (
            ledger.select("blob_id", F.explode("scans").alias("scan"))
            .groupBy("blob_id")
            .agg(F.collect_set(F.concat_ws("@", "scan.kind", "scan.version")).alias("seen"))
        )
        todo = chosen.join(seen, "blob_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        todo = todo.where(F.size(F.array_except(F.lit(rule_names), "seen")) > 0)
    todo = todo.withColumnRenamed("blob_id", "chosen_blob").hint("shuffle_hash")
    texts = addressed.join(
        todo, F.col("path").eqNullSafe(F.col("chosen_path")) & (F.col("blob_id") == F.col("chosen_blob"))
    ).select("blob_id", "seen", F.coalesce("text", F.lit("")).alias("text"))
    matched = texts.select(
        "blob_id", "seen", "text",
        *[
            F.when(
                ~F.array_contains("seen", f"{r.kind}@{r.version}"),
                F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0)),
            ).alias(f"found_{r.kind}")
            for r in rules
        ],
    )
    scans = [
        F.when(
            F.col(f"found_{r.kind}").isNotNull(),
            F.struct(
                F.lit(r.kind).alias("kind"),
                F.lit(r.version).alias("version"),
                F.when(F.size(f"found_{r.kind}") > 0, spans_of(F.col(f"found_{r.kind}"), F.col("text"), r))
                .otherwise(F.array().cast("array<struct<start:bigint,end:bigint>>"))
                .alias("spans"),
            ),
        )
        for r in rules
    ]
    scanned = matched.select("blob_id", F.array_compact(F.array(*scans)).cast(SCANS).alias("scans"))
    # Exact repeats of the chosen row scan the same content again.
    return scanned.dropDuplicates(["blob_id"])


def findings(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Contents with secrets: ``blob_id`` and ``found``, the spans (``start``,
    ``rank`` of the kind in ``rules``, ``kind``, ``end``) of the given rule
    versions in text order."""
    ranks = F.lit([f"{r.kind}@{r.version}" for r in rules])
    scans = F.filter("scans", lambda s: F.array_contains(ranks, F.concat_ws("@", s["kind"], s["version"])))
    spans = F.flatten(F.transform(scans, lambda s: F.transform(s["spans"], lambda x: F.struct(
        x["start"].alias("start"),
        F.array_position(ranks, F.concat_ws("@", s["kind"], s["version"])).alias("rank"),
        s["kind"].alias("kind"),
        x["end"].alias("end"),
    ))))
    found = ledger.select("blob_id", spans.alias("found")).where(F.size("found") > 0)
    # A content has a row for each scan that added rule versions.
    merged = found.groupBy("blob_id").agg(F.flatten(F.collect_list("found")).alias("found"))
    return merged.select("blob_id", F.array_sort("found").alias("found"))


def join_to_paths(versions: DataFrame, found: DataFrame) -> DataFrame:
    """Every row of ``versions`` with its ``blob_id`` and the columns of
    ``found``, null where its content holds no secret."""
    return versions.select("path", content_address(F.col("text")).alias("blob_id")).join(found, "blob_id", "left")


def update_ledger(versions: DataFrame, ledger_dir: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger in ``ledger_dir`` lacks and add it there; returns the
    whole ledger.  An absent one is created."""
    spark = versions.sparkSession
    known = spark.read.parquet(ledger_dir) if path_exists(spark, ledger_dir) else None
    scan_unseen(versions, known, rules).write.mode("append").parquet(ledger_dir)
    return spark.read.parquet(ledger_dir)


def secret_report(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Per document, the number of secrets of each base kind, a digest of their
    positions and all spans.  With ``ledger_dir`` only contents that the ledger
    there lacks are scanned; without it a new ledger is written."""
    versions = corpus_table(spark, tables_dir).select(F.col("doc_id").alias("path"), "text")
    ledger = update_ledger(versions, ledger_dir or work_folder(spark, "secret-ledger"))
    base_kinds = [r.kind for r in BASE_RULES]
    found = findings(ledger)
    base = F.filter("found", lambda s: s["kind"].isin(base_kinds))
    digest = found.select(
        "blob_id",
        *[count_kind(F.col("found"), kind).alias(f"n_{kind}") for kind in base_kinds],
        F.sha2(spans_as_text(base), 256).alias("base_sha256"),
        spans_as_text(F.col("found")).alias("spans"),
    )
    # Stored apart, so that the join may split a content that very many paths share.
    return join_to_paths(versions, stored(digest, "secret-findings")).select(
        F.col("path").alias("doc_id"),
        *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in base_kinds],
        F.coalesce("base_sha256", F.sha2(F.lit(""), 256)).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
        "blob_id",
    )
