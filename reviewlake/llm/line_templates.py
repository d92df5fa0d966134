"""Dropping boilerplate lines by their log template. Built-in functions only.

Banners, bylines and footers recur with a date or a name filled in, so comparing whole lines misses
them. As in the log parser Drain (He et al., 2017), a line descends a tree of fixed depth: by its
number of tokens, then by each of its leading tokens. Lines that reach the same leaf are compared
token by token, and the fields in which they vary become ``<*>``.

Drain reads one line after another. Here a leaf's tokens are counted by position instead, and each
line keeps its commonest ones, so the templates depend neither on order nor on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.documents import join_doc_results, as_lookup_table, with_digest
from reviewlake.operators.joins import null_safe_join, union_by_name
from reviewlake.runtime import pin

WILDCARD = "<*>"

# An ASCII token with a digit, a mail address or a URL is a variable field from the start.
_FIELD_PATTERN = r"(?<![^ ])(?=[!-~]*?(?:[0-9@]|://))[!-~]++(?![^ ])"


@dataclass(frozen=True)
class TemplateRule:
    """The depth of the tree, what a template keeps of a line, and when it recurs.

    A template keeps the commonest ``similarity`` of a line's tokens with all that tie, and at least
    ``min_constants`` (or all of a shorter line). It recurs if it is found in ``min_documents``
    different texts; exact copies of a document count once, and so do repeats within one.

    A line of over ``passage_tokens`` tokens does not come twice by chance: it is also a template by
    itself, which recurs from ``min_passage_documents`` different texts on. Its fields may vary if
    it is that long without them.

    A recurring line goes everywhere. With ``keep_first`` it stays in the text with the smallest id,
    so that a family of near copies is not wiped out altogether.
    """

    leading_tokens: int = 2
    similarity: float = 0.5
    min_constants: int = 4
    min_documents: int = 5
    keep_first: bool = False
    passage_tokens: int = 50
    min_passage_documents: int = 2


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) != ""


def _explode_lines(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Each non-blank ``line`` with single spaces, and its ``line_no``, ``width`` and ``leaf``."""
    texts = with_digest(docs).withColumn("text_key", F.xxhash64("text"))
    known = ["doc_id", "digest", "text_key"]
    raw = F.col("raw")
    lines = texts.select(
        *known, F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    is_untidy = raw.contains("  ") | raw.contains("\t") | raw.contains("\r")
    line = F.trim(
        F.when(is_untidy, F.regexp_replace(raw, "[ \t\r]+", " ")).otherwise(raw)
    )
    width = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "))) + 1
    head = F.regexp_replace(
        F.substring_index("line", " ", rule.leading_tokens), _FIELD_PATTERN, WILDCARD
    )
    return (
        lines.filter(_is_non_blank(raw))
        .select(*known, "line_no", line.alias("line"))
        .withColumn("width", width)
        .withColumn("leaf", F.xxhash64("width", head))
    )


def _find_recurring_keys(
    rows: DataFrame, key: str, rule: TemplateRule, *more: Column
) -> DataFrame:
    """The keys that recur. All rows of a key agree in ``is_passage``."""
    texts = F.count_distinct("text_key").alias("n_documents")
    counted = rows.groupBy(key, "is_passage").agg(texts, *more)
    found = F.col("n_documents")
    is_repeated_passage = F.col("is_passage") & (found >= rule.min_passage_documents)
    return counted.filter(is_repeated_passage | (found >= rule.min_documents)).drop(
        "is_passage"
    )


def _find_candidate_lines(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """The lines of the leaves that enough texts reach, as a ``form`` with fields masked.

    A line of nothing but fields, such as a row of figures, is not masked: no words would be left
    by which to know its template. One that is long only by its fields is also kept ``verbatim``.
    """
    lines = _explode_lines(docs, rule).withColumn(
        "is_passage", F.col("width") > rule.passage_tokens
    )
    busy = as_lookup_table(pin(_find_recurring_keys(lines, "leaf", rule)))
    masked = F.regexp_replace("line", _FIELD_PATTERN, WILDCARD)
    unmasked = F.replace("masked", F.lit(WILDCARD))
    fields = (F.octet_length("masked") - F.octet_length(unmasked)) / len(WILDCARD)
    is_long_by_fields = F.col("is_passage") & (
        F.col("width") - fields <= rule.passage_tokens
    )
    return pin(
        lines.join(busy, "leaf")
        .withColumnRenamed("n_documents", "leaf_documents")
        .withColumn("masked", masked)
        .withColumn("form", F.expr(r"if(masked RLIKE '\\p{L}', masked, line)"))
        .withColumn("form_key", F.xxhash64("form"))
        .withColumn("verbatim", F.when(is_long_by_fields, F.col("line")))
        .drop("line", "masked")
    )


def _extract_templates(suspects: DataFrame, rule: TemplateRule) -> DataFrame:
    """The ``template`` of each ``form_key`` that has enough common tokens to recur."""
    weights = suspects.groupBy("form_key").agg(
        F.count_distinct("text_key").alias("weight")
    )
    distinct = suspects.select("leaf", "width", "form", "form_key").distinct()
    forms = distinct.join(weights, "form_key")
    tokens = (
        pin(forms)
        .select("*", F.posexplode(F.split("form", " ")).alias("place", "token"))
        .withColumn("cell", F.xxhash64("leaf", "place", "token"))
    )
    counts = tokens.groupBy("cell").agg(F.sum("weight").alias("count"))
    common = as_lookup_table(pin(counts.filter(F.col("count") >= rule.min_documents)))

    in_line = Window.partitionBy("form_key")
    share = F.ceil(F.col("width") * rule.similarity)
    needed = F.least("width", F.greatest(share, F.lit(rule.min_constants)))
    skipped = F.col("place") - F.lag("place", 1, -1).over(in_line.orderBy("place")) - 1
    part = F.concat(F.repeat(F.lit(f"{WILDCARD} "), skipped), "token").alias("part")
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "part")))["part"], " "
    )
    tail = F.repeat(F.lit(f" {WILDCARD}"), F.col("width") - F.max("place") - 1)
    return pin(
        tokens.join(common, "cell")
        .withColumn("turn", F.rank().over(in_line.orderBy(F.desc("count"))))
        .filter(F.col("turn") <= needed)
        .select("form_key", "width", "place", part)
        .groupBy("form_key", "width")
        .agg(F.concat(body, tail).alias("template"), F.count("*").alias("constants"))
        .filter(F.col("constants") >= needed)
        .select("form_key", "template", F.xxhash64("template").alias("template_key"))
    )


def _parse_lines(docs: DataFrame, rule: TemplateRule) -> tuple[DataFrame, DataFrame]:
    """The lines with each ``template_key`` that they have, and the templates."""
    suspects = _find_candidate_lines(docs, rule)
    crowded = suspects.filter(F.col("leaf_documents") >= rule.min_documents)
    templates = _extract_templates(crowded, rule)
    fitted = crowded.join(as_lookup_table(templates.drop("template")), "form_key")
    passages = (
        suspects.filter("is_passage")
        .withColumn("template", F.coalesce("verbatim", "form"))
        .withColumn("template_key", F.xxhash64("template", "is_passage"))
    )
    lines = union_by_name(fitted.withColumn("is_passage", F.lit(False)), passages)
    return (
        lines.select(
            "template_key", "is_passage", "text_key", "doc_id", "digest", "line_no"
        ),
        union_by_name(templates, passages).select("template_key", "template"),
    )


def find_recurring_templates(
    docs: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Each recurring ``template`` with its ``n_documents``, to see what would be dropped."""
    lines, templates = _parse_lines(docs, rule)
    recurring = _find_recurring_keys(lines, "template_key", rule)
    named = recurring.join(templates.distinct(), "template_key")
    return named.groupBy("template").agg(F.max("n_documents").alias("n_documents"))


def _strip_recurring_lines(docs: DataFrame, rule: TemplateRule) -> DataFrame:
    """Each whole ``row``, its ``lines``, its edited ``text``, ``n_lines`` and ``n_dropped``."""
    parsed, _ = _parse_lines(docs, rule)
    lines = pin(parsed)
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key"))["text_key"].alias(
        "first"
    )
    recurring = as_lookup_table(
        pin(_find_recurring_keys(lines, "template_key", rule, first))
    )
    dropped = null_safe_join(lines, recurring, ["template_key"])
    if rule.keep_first:
        dropped = dropped.filter(F.col("text_key") != F.col("first"))
    found = pin(
        dropped.groupBy("doc_id", "digest").agg(
            F.collect_set("line_no").alias("dropped")
        )
    )

    rows = join_doc_results(docs, found, "left").select(
        F.struct("docs.*").alias("row"),
        F.split("docs.text", "\n").alias("lines"),
        "found.dropped",
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    rest = F.array_join(
        F.transform(kept, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return rows.select(
        "row",
        "lines",
        F.when(F.isnotnull("dropped"), rest).otherwise(F.col("row.text")).alias("text"),
        F.when(F.col("row.text") != "", F.size("lines")).otherwise(0).alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, rule: TemplateRule = TemplateRule()) -> DataFrame:
    """``doc_id``, the ``text`` without recurring lines, ``n_lines`` before, and ``n_dropped``.

    Lines end at a line feed, and tokens at spaces, tabs and carriage returns. Blank lines and all
    other kept lines are unchanged. A null text stays null; like an empty one, it has no lines.
    """
    edited = _strip_recurring_lines(docs.select("doc_id", "text"), rule)
    return edited.select("row.doc_id", "text", "n_lines", "n_dropped")


def drop_template_lines(
    docs: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """The rows with all their columns and edited texts, less those that lost all they said."""
    has_lines_left = F.size(F.filter("lines", _is_non_blank)) > F.col("n_dropped")
    kept = _strip_recurring_lines(docs, rule).filter(
        (F.col("n_dropped") == 0) | has_lines_left
    )
    return kept.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
