"""Secrets in texts, each content scanned once for each version of a rule.

Versions of a file repeat their content over branches, copies and releases. So
every text is named by the SHA-256 of its bytes, and a ledger of Parquet files
keeps what each rule version found in each content. A run scans only contents
that the ledger lacks, and known ones only with new or changed rules; the
findings are then joined back to all rows that have the content.

Everything runs as Spark expressions. Spark has no function for the places of
all matches, so they are added up from the lengths of the matches and of the
text between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.common import new_folder, read_documents

LEDGER_SCHEMA = "content string, rules array<string>, found array<struct<start: long, rule: string, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must have ``at_least`` characters. Raise ``version`` with every change."""

    name: str
    pattern: str
    group: int = 0
    at_least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


#: Passwords and keys given to a name, cloud access keys, long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, at_least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Headers of private keys, signed web tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]{8,}[.][A-Za-z0-9_-]{8,}"),
)


def _content(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    spark.range(0).select(F.from_json(F.lit(None), LEDGER_SCHEMA).alias("row")).select("row.*").write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def _matches(rule: Rule) -> Column:
    """Per match in ``text``: the rule, the characters before it since the last match, its own, and whether it is long enough."""
    parts = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("before"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("all"),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )
    measured = F.transform(
        parts,
        lambda m: F.struct(
            F.lit(rule.name).alias("rule"),
            F.length(m["before"]).cast("long").alias("before"),
            F.length(m["all"]).cast("long").alias("length"),
            (F.length(m["value"]) >= rule.at_least).alias("counts"),
        ),
    )
    return F.when(F.array_contains("unseen", rule.key) & F.col("text").rlike(rule.pattern), measured).otherwise(F.array())


def update_ledger(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> None:
    """Scan what the ledger in folder ``ledger`` has not seen, and append the findings.

    An interrupted run appends nothing. If two runs scan one content at the same
    time, its findings are there twice and are read once.
    """
    known = _read_ledger(texts.sparkSession, ledger).groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    contents = texts.select(_content(text).alias("content"), F.coalesce(F.col(text), F.lit("")).alias("text")).dropDuplicates(["content"])
    wanted = F.array(*[F.lit(r.key) for r in rules])
    unseen = (
        contents.join(known, "content", "left")
        .withColumn("unseen", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))))
        .where(F.size("unseen") > 0)
    )
    matched = unseen.select("content", "unseen", F.flatten(F.array(*[_matches(r) for r in rules])).alias("matches")).select(
        "content", "unseen", F.posexplode_outer("matches").alias("place", "match")
    )
    so_far = Window.partitionBy("content", "match.rule").orderBy("place")
    end = F.sum(F.col("match.before") + F.coalesce("match.length", F.lit(0))).over(so_far)
    found = F.when(F.col("match.counts"), F.struct((F.col("end") - F.col("match.length")).alias("start"), F.col("match.rule").alias("rule"), "end"))
    (
        matched.withColumn("end", end)
        .groupBy("content")
        .agg(F.first("unseen").alias("rules"), F.collect_list(found).alias("found"))
        .write.mode("append")
        .parquet(ledger)
    )


def find_secrets(texts: DataFrame, keys: Sequence[str], ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """``keys`` of every row and ``found``, the secrets in its text, after bringing the ledger up to date.

    ``found`` is an array of (start, rule, end) in code points, the end
    exclusive, in order of start and then of ``rules``. Within a rule, matches
    are leftmost and do not overlap. Null and empty texts have none; repeated
    rows stay, each with its findings. Other columns are ignored.
    """
    update_ledger(texts, ledger, rules, text)
    current = F.array(*[F.lit(r.key) for r in rules])
    order = F.array(*[F.lit(r.name) for r in rules])
    one = (
        _read_ledger(texts.sparkSession, ledger)
        .where((F.size("found") > 0) & F.arrays_overlap("rules", current))
        .select("content", F.explode("found").alias("f"), "rules")
        .where(F.exists("rules", lambda k: F.array_contains(current, k) & k.startswith(F.concat("f.rule", F.lit("@")))))
    )
    place = F.struct(F.col("f.start").alias("start"), F.array_position(order, F.col("f.rule")).alias("order"), F.col("f.rule").alias("rule"), F.col("f.end").alias("end"))
    by_content = one.groupBy("content").agg(F.sort_array(F.collect_set(place)).alias("places"))
    plain = F.transform("places", lambda p: F.struct(p["start"].alias("start"), p["rule"].alias("rule"), p["end"].alias("end")))
    nothing = F.array().cast("array<struct<start: long, rule: string, end: long>>")
    rows = texts.select(F.struct(*keys).alias("row"), _content(text).alias("content"))
    return rows.join(by_content, "content", "left").select("row.*", F.coalesce(plain, nothing).alias("found"))


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")


def _of_rule(name: str) -> Column:
    return F.size(F.filter("found", lambda f: f["rule"] == name)).cast("long")


def secrets_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of all documents: counts of the base rules, a digest of their places, and all places."""
    found = find_secrets(read_documents(spark, base_dir), ["doc_id"], new_folder(spark, "secret-ledger"))
    names = [r.name for r in BASE_RULES]
    return found.select(
        "doc_id",
        *[_of_rule(name).alias(f"n_{name}") for name in names],
        F.sha2(_joined(F.filter("found", lambda f: f["rule"].isin(names))).cast("binary"), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"),
    )
