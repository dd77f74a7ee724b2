"""Secret scans that look at every content once, with a ledger of what was scanned.

Texts are versions of files, mails or pages; many are equal.  Each version is
addressed by the SHA-256 of its content (a *blob*).  The ledger lists, for
every blob, which rule versions have scanned it and what they found.  A run
scans only blob and rule-version pairs that the ledger lacks, so a nightly run
costs as much as the new contents, and a changed rule rescans for that rule
alone.  Findings are joined back to every version that has the content.

Everything is built-in Spark functions.  ``regexp_extract_all`` gives the
matches of a rule and ``split`` the stretches between them; their running
lengths are the positions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, or earlier contents stay unscanned
    by the new form.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


# The last two scan for their whole length at once: a run of fitting characters
# is one match, so asking for fewer and dropping short ones finds the same.
RULES = (
    Rule(
        "assign",
        r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)


FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"


def contents(versions: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(doc_id, blob)`` of every row; a null text is an empty one."""
    return versions.select(F.col(id_column).alias("doc_id"), _blob(F.col(text_column)).alias("blob"))


def _blob(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def scan_unseen(
    versions: DataFrame,
    paths: DataFrame,
    ledger: DataFrame | None = None,
    rules: tuple[Rule, ...] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Ledger rows ``(blob, rules, findings)`` for all pairs that ``ledger`` lacks.

    ``paths`` is :func:`contents` of ``versions``.  ``rules`` names the rule
    versions that looked at the blob; ``findings`` are structs of ``kind``,
    ``start`` and ``end`` (characters, end exclusive), and may be empty.
    """
    names = F.array(*(F.lit(rule.name) for rule in rules))
    blobs = paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if ledger is None:
        missing = blobs.withColumn("missing", names)
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        missing = blobs.join(seen, "blob", "left").select(
            "blob", "doc_id", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))).alias("missing")
        ).where(F.size("missing") > 0)
    missing = stored(missing, "unseen")

    # One version of each unseen blob is read.  The small side is hashed, so texts are not sorted.
    texts = versions.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    unseen = texts.join(missing.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("doc_id"))).where(_blob(F.col("text")) == F.col("blob"))

    def looked_at(rule: Rule) -> Column:
        wanted = F.array_contains("missing", rule.name) & F.col("text").rlike(rule.pattern)
        found = F.struct(
            F.lit(rule.kind).alias("kind"),
            F.transform(F.split("text", rule.pattern, -1), F.length).alias("gaps"),
            F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("matches"),
        )
        return F.when(wanted, found)

    per_rule = unseen.select("blob", F.explode(F.array(*map(looked_at, rules))).alias("found")).where("found is not null")
    each = per_rule.select("blob", "found.*").dropDuplicates(["blob", "kind"]).select(
        "blob", "kind", F.posexplode(F.arrays_zip("gaps", "matches")).alias("at", "piece")
    )
    until_here = Window.partitionBy("blob", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ends = each.withColumn("end", F.sum(F.col("piece.gaps") + F.coalesce(F.length("piece.matches"), F.lit(0))).over(until_here))
    counted = reduce(
        lambda otherwise, rule: F.when(
            F.col("kind") == rule.kind, F.length(F.regexp_extract("piece.matches", rule.pattern, rule.group)) >= rule.least
        ).otherwise(otherwise),
        rules,
        F.lit(False),
    )
    finding = F.struct("kind", (F.col("end") - F.length("piece.matches")).alias("start"), "end")
    findings = ends.where(F.col("piece.matches").isNotNull() & counted).groupBy("blob").agg(F.collect_list(finding).alias("findings"))
    return missing.join(findings, "blob", "left").select(
        "blob", F.col("missing").alias("rules"), F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings")
    )


def findings_by_blob(ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(blob, findings)`` for blobs with any, ordered by start and then by the order of ``rules``.

    Only findings of the given rule versions count.
    """
    order = F.create_map(*(F.lit(x) for n, rule in enumerate(rules) for x in (rule.kind, n)))
    current = F.array(*(F.lit(rule.name) for rule in rules))
    return (
        ledger.select("blob", F.array_intersect("rules", current).alias("rules"), F.explode("findings").alias("finding"))
        .where(F.exists("rules", lambda name: F.substring_index(name, "@", 1) == F.col("finding.kind")))
        .select("blob", F.struct("finding.start", order[F.col("finding.kind")].alias("order"), "finding.end", "finding.kind").alias("finding"))
        .groupBy("blob").agg(F.sort_array(F.collect_set("finding")).alias("findings"))
        .select("blob", F.transform("findings", lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))).alias("findings"))
    )


def scan(versions: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, findings)`` for every row of ``versions``, starting from an empty ledger.

    A null or empty text has no findings; repeated rows repeat theirs.  To
    keep a ledger between runs, store the rows of :func:`scan_unseen` and
    pass all of them the next time.
    """
    paths = stored(contents(versions, id_column, text_column), "contents")
    ledger = stored(scan_unseen(versions, paths, None, rules, id_column, text_column), "ledger")
    found = stored(findings_by_blob(ledger, rules), "findings")
    return paths.join(found, "blob", "left").select("doc_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def redact(versions: DataFrame, found: DataFrame, text_column: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The rows of ``versions`` with every secret of ``found`` (:func:`findings_by_blob`) replaced by ``mask``.

    Overlapping secrets become one mask.  All else stays as it is.
    """
    text = F.col(text_column)

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["end"] + 1, F.greatest(span["start"] - state["end"], F.lit(0)).cast("int"))
        parts = F.when(span["start"] >= state["end"], F.concat(state["parts"], F.array(before, F.lit(mask)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["end"], span["end"].cast("int")).alias("end"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(
        "__findings", start, cut, lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["end"] + 1, F.length(text)))
    )
    marked = versions.withColumn("__blob", _blob(text)).join(
        found.toDF("__blob", "__findings").hint("shuffle_hash"), "__blob", "left"
    )
    columns = (F.when(F.col("__findings").isNull(), text).otherwise(clean).alias(name) if name == text_column else F.col(name) for name in versions.columns)
    return marked.select(*columns)
