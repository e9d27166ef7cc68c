"""Secrets in every version of every file, scanned once per content.

A version is addressed by the SHA-256 of its text (its blob). A ledger on storage
notes, for each blob, which rules have been applied and what they found. A scan
therefore looks only at blobs that are new, or at old ones with rules that are new
or have a new version, and then joins the findings to all rows that hold the blob.

Everything is a column expression. Spark's functions give the matches of a pattern but
not their places; these follow from the lengths of the matches and of the text
between them.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.sizing import at_most, broadcast_if_small, SMALL_ROWS
from ledgerlens.session import work_path
from ledgerlens.sources.files import PUBLISHED_MARKER, exists, list_dirs, new_version, publish


class Rule(NamedTuple):
    """What marks a secret. A match counts if its ``group`` has ``least`` characters."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=1, least=6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    # Tokens that their issuers mark by a prefix: code hosting, chat, cloud and payment services.
    Rule("service", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}"
                    r"|[rs]k_live_[A-Za-z0-9]{16,})"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{1,64}@"),
]

_FOUND = "array<struct<rule:string,start:bigint,end:bigint>>"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def places(text: Column, rule: Rule) -> Column:
    """(rule, start, end) of all matches that count, in code points."""
    pattern, none = F.lit(rule.pattern), F.array().cast(_FOUND)

    def located(matches: Column) -> Column:
        lengths = F.transform(F.split(text, rule.pattern, -1), lambda gap, at: F.struct(
            F.length(gap).cast("long").alias("gap"), F.length(F.get(matches, at)).cast("long").alias("match")))
        zero = F.struct(F.lit(0).cast("long").alias("at"), none.alias("found"))
        step = lambda seen, x: F.struct(
            (seen["at"] + x["gap"] + F.coalesce(x["match"], F.lit(0))).alias("at"),
            F.when(x["match"].isNull(), seen["found"]).otherwise(F.array_append(seen["found"], F.struct(
                F.lit(rule.key).alias("rule"), (seen["at"] + x["gap"]).alias("start"),
                (seen["at"] + x["gap"] + x["match"]).alias("end")))).alias("found"))
        found = F.aggregate(lengths, zero, step, lambda seen: seen["found"])
        if rule.least <= 1:
            return found
        return _bind(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda parts: F.filter(
            found, lambda _, at: F.length(F.get(parts, at)) >= rule.least))

    return _bind(F.regexp_extract_all(text, pattern, F.lit(0)),
                 lambda matches: F.when(F.size(matches) == 0, none).otherwise(located(matches)))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, rules, found) of all finished scans; a blob has a row for each scan of it."""
    parts = [f"{ledger}/{part}" for part in list_dirs(spark, ledger)
             if exists(spark, f"{ledger}/{part}/{PUBLISHED_MARKER}")]
    if not parts:
        return spark.createDataFrame([], f"blob string, rules array<string>, found {_FOUND}")
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{part}/blobs") for part in parts])


def update_ledger(texts: DataFrame, ledger: str, rules: list[Rule] = RULES) -> None:
    """Scan what the ledger lacks of ``texts`` (blob, text) and add it to the ledger.

    A scan counts once it is complete, so a failed one is simply repeated. Copies of a
    text are reduced to one before they are moved.
    """
    spark = texts.sparkSession
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
    folder = work_path(spark, "unseen-blobs")
    (texts.select("blob").distinct().join(seen, "blob", "left")
     .select("blob", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules"))
     .filter(F.size("rules") > 0).write.parquet(folder))
    unseen = spark.read.parquet(folder)
    if unseen.isEmpty():
        return
    if at_most(unseen, SMALL_ROWS):
        unseen = F.broadcast(unseen)
        texts = texts.join(unseen.select("blob"), "blob", "left_semi")
    once = texts.groupBy("blob").agg(F.first("text").alias("text")).join(unseen, "blob")
    found = [F.when(F.array_contains("rules", rule.key), places(F.col("text"), rule))
             .otherwise(F.array().cast(_FOUND)) for rule in rules]
    version = new_version(ledger)
    once.select("blob", "rules", F.concat(*found).alias("found")).write.parquet(f"{version}/blobs")
    publish(spark, version)


def scan_versions(versions: DataFrame, ledger: str, *, text: str = "text",
                  rules: list[Rule] = RULES) -> DataFrame:
    """``versions`` without ``text``, with its ``blob`` and ``secrets``.

    ``versions`` has a row for each version of each file; all its columns but ``text``
    are returned, and those called ``blob`` or ``secrets`` are replaced. ``secrets``
    lists (start, rank, kind, end) by start, then by the order of ``rules``. NULL texts
    count as empty and hold none. Repeated rows get the same findings. ``ledger`` is the
    folder of the ledger; it may be new, and every call brings it up to date.
    """
    spark = versions.sparkSession
    others = [c for c in versions.columns if c not in (text, "blob", "secrets")]
    content = F.coalesce(F.col(text), F.lit(""))
    blob = F.sha2(content, 256)
    update_ledger(versions.select(blob.alias("blob"), content.alias("text")), ledger, rules)

    rank = {rule.key: (k, rule.kind) for k, rule in enumerate(rules)}
    table = F.create_map(*[F.lit(x) for key, (k, _) in rank.items() for x in (key, k)])
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    current = F.filter("found", lambda x: x["rule"].isin(list(rank)))
    folder = work_path(spark, "blob-secrets")
    # Stored, so that Spark can split the rows of a much repeated blob over several tasks.
    (read_ledger(spark, ledger).select("blob", F.explode(current).alias("x"))
     .select("blob", table[F.col("x.rule")].alias("rank"), "x.start", "x.end")
     .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
         "start", "rank", F.get(kinds, F.col("rank")).alias("kind"), "end"))).alias("secrets"))
     .write.parquet(folder))
    secrets = spark.read.parquet(folder)
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return (versions.select(*others, blob.alias("blob")).join(broadcast_if_small(secrets), "blob", "left")
            .select(*others, "blob", F.coalesce("secrets", none).alias("secrets")))
