"""Secrets in every version of a text, scanned once per content and rule set.

Versions are addressed by their content's SHA-256.  A ledger keeps, for each
rule-set version and blob, what the scan found; later runs scan only blobs that
the ledger lacks, and findings are joined back to all documents that hold the
blob.  Everything runs as Spark expressions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barsmith.llm.tables import any_columns, join_hot, one_row_per_key, only_ids, repeated_keys, without_ids, written


class Rule(NamedTuple):
    """A regular expression, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs to its END line.  Without one it runs over header lines and
# base64 text; line breaks may be escaped, as in JSON.
_KEY_BREAK = r"(?:\s|\\[nr])*+"
_KEY_TEXT = rf"(?:{_KEY_BREAK}(?:[A-Za-z]+-[A-Za-z]+:\x20[^\r\n\\]*+|[A-Za-z0-9+/=]{{20,}}+|[A-Za-z0-9+/=]++(?=[\x20\t]*(?:[\r\n\\\"']|\z))))*+"
_PRIVATE_KEY = rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{{0,20}}PRIVATE KEY-----|{_KEY_TEXT})"

# The order settles which of two kinds comes first at the same start.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
)
RULES_VERSION = "2"
MASK = "[secret]"

_FINDINGS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"
LEDGER_SCHEMA = f"blob binary, findings {_FINDINGS}, rules string"


def _matches(text: Column, rule: Rule) -> Column:
    """Every match in order: the text before it, the match, and the length the rule measures."""
    pattern = F.lit(rule.pattern)
    return F.when(
        text.rlike(rule.pattern),
        F.arrays_zip(
            F.split(text, rule.pattern, -1).alias("gap"),
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
            F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
        ),
    )


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of each (blob, text) row, ordered by start and rule; positions are code points, ends exclusive."""
    found = blobs.select("blob", F.array(*(
        F.struct(F.lit(i).alias("rank"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"), _matches(F.col("text"), r).alias("m"))
        for i, r in enumerate(rules)
    )).alias("by_rule"))
    # Only blobs with a match go through the positions below.
    hits = found.select("blob", F.explode("by_rule").alias("r")).filter("r.m IS NOT NULL")
    hits = hits.select("blob", "r.rank", "r.kind", "r.least", F.posexplode("r.m").alias("i", "x")).select(
        "blob", "rank", "kind", "least", "i", F.char_length("x.gap").alias("gap"), F.char_length("x.hit").alias("length"), F.char_length("x.part").alias("part")
    )
    before = Window.partitionBy("blob", "rank").orderBy("i")
    end = F.sum(F.col("gap") + F.coalesce("length", F.lit(0))).over(before)
    spans = hits.withColumn("end", end).filter("length IS NOT NULL AND part >= least").select(
        "blob", F.struct((F.col("end") - F.col("length")).alias("start"), "rank", "kind", "end").alias("s")
    )
    return spans.groupBy("blob").agg(F.array_sort(F.collect_list("s")).alias("findings"))


def _recorded(docs: DataFrame, ledger: str, rules_version: str) -> DataFrame | None:
    try:
        rows = docs.sparkSession.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.filter(F.col("rules") == rules_version).select("blob", "findings")


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, rules_version: str = RULES_VERSION) -> DataFrame:
    """``doc_id``, ``blob`` and ``findings`` of every row of ``docs``.

    ``ledger`` is a folder on shared storage.  Blobs that it lacks for
    ``rules_version`` are scanned and added; give changed rules a new version.
    Null texts count as empty.  A row without secrets has an empty list.
    Repeated rows and doc_ids give a row each; an empty table gives none.
    """
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    versions = versions.withColumn("blob", F.unhex(F.sha2("text", 256)))
    seen = _recorded(docs, ledger, rules_version)
    unseen = versions.select("blob", "text") if seen is None else without_ids(versions.select("blob", "text"), seen, "blob")
    fresh = one_row_per_key(unseen, "blob", "text", repeated_keys(unseen, "blob"))
    found = written(scan(fresh, rules), "findings")
    blobs = unseen.select("blob").distinct()
    new = join_hot(blobs, found, ["blob"], "left")
    new.withColumn("rules", F.lit(rules_version)).write.mode("append").parquet(ledger)
    # Two runs at once may both have added a blob.
    known = _recorded(docs, ledger, rules_version).dropDuplicates(["blob"])
    none = F.array().cast(_FINDINGS)
    return join_hot(versions.select("doc_id", "blob"), known, ["blob"], "left").select("doc_id", "blob", F.coalesce("findings", none).alias("findings"))


@any_columns
def mask_secrets(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with every secret replaced by a mask; documents without secrets pass unchanged.

    A column ``n_chars``, if there is one, is set to the new length.
    """
    hit = written(find_secrets(docs, ledger).filter("size(findings) > 0").select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings")).dropDuplicates(["_blob"]), "blobs_to_mask")
    rows = docs.withColumn("_blob", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)))
    clean = without_ids(rows, hit, "_blob")
    marked = join_hot(only_ids(rows, hit, "_blob"), hit, ["_blob"])
    masked = F.aggregate(
        "_findings",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] < acc["at"], acc["out"])
            .otherwise(F.concat(acc["out"], F.substring("text", (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(MASK))).alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substring("text", (acc["at"] + 1).cast("int"), F.char_length("text"))),
    )
    marked = marked.withColumn("text", masked)
    if "n_chars" in docs.columns:
        marked = marked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns).unionByName(marked.select(*docs.columns))
