"""Secret detection and redaction in pure Spark SQL, with linking of multi-part credentials.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong candidates
are conclusive on their own and are always reported. Weak candidates are ambiguous: any
username, address or random-looking string could match. They are reported only when a
complementary part appears nearby in the same scope, which is a paragraph or a ``[section]``.

Positions are 0-based code point offsets, and a span's end is exclusive.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunefold.llm.corpus import document_key, key_by_document, text_or_empty
from tunefold.operators.joins import lookup_join
from tunefold.sources.scratch import stored


@dataclass(frozen=True)
class DetectionRule:
    """A regex rule for candidates. Matches are leftmost and non-overlapping, then filtered by ``min_length``.

    The value is capture group 1 and must end the match. Only texts containing one of the ``hints`` are searched.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    hints: tuple[str, ...] = ("",)


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]{0,251}[A-Za-z0-9](?::\d{1,5})?"
_LOGIN_PATTERN = r"[^\s:/@]{1,128}"

RULES = (
    DetectionRule(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        strong=True,
        min_length=12,
        hints=(":", "="),
    ),
    DetectionRule(
        "access", "identifier", r"(AKIA[A-Z0-9]{14,})", strong=True, hints=("AKIA",)
    ),
    DetectionRule("hex", "secret", r"([0-9a-f]{16,})", strong=True),
    DetectionRule(
        "account",
        "identifier",
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:client|app|key|account)[_-]?s?id){_ASSIGNMENT_PATTERN}([\w.@-]{{2,}}\w)",
        hints=(":", "="),
    ),
    DetectionRule(
        "account",
        "identifier",
        rf"://({_LOGIN_PATTERN})(?=:[^\s/@]{{1,256}}@)",
        hints=("://",),
    ),
    DetectionRule("account", "identifier", r"\b(ASIA[A-Z0-9]{16})\b", hints=("ASIA",)),
    DetectionRule(
        "passcode",
        "secret",
        rf"""(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api)?key){_ASSIGNMENT_PATTERN}([^\s"',;<>\[\]]{{6,}})""",
        hints=(":", "="),
    ),
    DetectionRule(
        "passcode",
        "secret",
        rf"://{_LOGIN_PATTERN}:([^\s/@]{{1,256}})(?=@)",
        hints=("://",),
    ),
    DetectionRule(
        "opaque",
        "secret",
        r"""(?<![^\s"'=,;(])(?=[\w+/-]{32})(?=[\w+/-]*?[a-z])(?=[\w+/-]+?[A-Z])(?=[\w+/-]*?[\d+/])([\w+/-]++={0,2})""",
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        rf"(?<=[a-z0-9])://(?:[^\s/@]{{1,385}}@)?({_HOST_PATTERN})",
        hints=("://",),
    ),
    DetectionRule(
        "endpoint",
        "endpoint",
        rf"(?<![A-Za-z])(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}((?>{_HOST_PATTERN}))(?!://)",
        hints=(":", "="),
    ),
)

# A blank line or a ``[section]`` header on its own line starts a new scope.
_SCOPE_START = DetectionRule(
    "scope", "scope", r"(\n[ \t\r]*+(?:\[[\w .-]{1,64}\][ \t\r]*+)?)(?=\n)"
)

_BLOCK_CHARS = 1024


def find_secrets(
    documents: DataFrame, rules: tuple[DetectionRule, ...] = RULES, max_gap: int = 256
) -> DataFrame:
    """Return detected spans: ``document``, ``rule`` (its index), ``kind``, ``role``, ``start``, ``end``, ``linked``.

    A span covers only the value. ``match_start`` is the start of the full match, such as the key in an assignment.

    ``linked`` lists the roles of the non-overlapping complementary parts in the same scope that are
    at most ``max_gap`` code points away. A secret complements an identifier or an endpoint; those
    two do not complement each other. A weak candidate requires a link, and is dropped if it is
    contained in another candidate.

    Null and empty texts produce no spans. Duplicate rows share one set of spans.
    """
    candidates = stored(_locate_candidates(documents, rules))

    def explode_to_bins(margin: int) -> DataFrame:
        first_bin, last_bin = (
            F.floor(offset / (max_gap + 1))
            for offset in (F.col("start") - margin, F.col("end") + margin)
        )
        return candidates.withColumn("cell", F.explode(F.sequence(first_bin, last_bin)))

    neighbors = explode_to_bins(max_gap).select(F.struct("*").alias("other"))
    other = F.col("other")
    gap = F.greatest(other.start - F.col("end"), F.col("start") - other.end)
    is_complementary = (F.col("role") == "secret") != (other.role == "secret")
    key_conditions = [F.col(key) == other[key] for key in ("document", "scope", "cell")]
    return (
        explode_to_bins(0)
        .join(
            neighbors,
            [*key_conditions, is_complementary, gap.between(0, max_gap)],
            "left",
        )
        .groupBy(
            "document", "rule", "kind", "role", "start", "end", "match_start", "strong"
        )
        .agg(F.sort_array(F.collect_set(other.role)).alias("linked"))
        .filter(F.col("strong") | (F.size("linked") > 0))
        .select(
            "document", "rule", "kind", "role", "start", "end", "linked", "match_start"
        )
    )


def group_spans_by_document(
    secrets: DataFrame, full_match_kinds: Sequence[str] = ()
) -> DataFrame:
    """Collect the ``spans`` of each ``document`` that has any, sorted by start and then by rule index.

    Spans whose kind is in ``full_match_kinds`` cover the full match; the others cover only the value.
    """
    start = F.when(
        F.col("kind").isin(list(full_match_kinds)), F.col("match_start")
    ).otherwise(F.col("start"))
    spans = F.sort_array(
        F.collect_list(F.struct(start.alias("start"), "rule", "end", "kind"))
    )
    return secrets.groupBy("document").agg(spans.alias("spans"))


def redact(
    documents: DataFrame, secrets: DataFrame, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of overlapping spans with the placeholder, preserving all rows and columns.

    Texts without spans, including nulls, are unchanged. ``n_chars``, if present, is updated for redacted texts.
    """
    spans = F.col("spans")
    preceding_window = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_max_end = F.max("end").over(preceding_window)
    is_first_of_run = prev_max_end.isNull() | (prev_max_end < F.col("start"))
    retained_span = F.struct(
        F.coalesce(prev_max_end, F.lit(0)).alias("start"), F.col("start").alias("end")
    )
    retained_df = (
        secrets.withColumn("kept", F.when(is_first_of_run, retained_span))
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list("kept")).alias("spans"),
            F.max("end").alias("tail"),
        )
    )
    # Taking a substring by code point scans from the start of the text, so split long texts into blocks first.
    text_blocks = F.regexp_extract_all(
        "row.text", F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
    )
    joined_df = lookup_join(
        key_by_document(documents), stored(retained_df), "document", "left"
    )
    joined_df = joined_df.withColumn(
        "blocks", F.explode(F.array(F.when(spans.isNotNull(), text_blocks)))
    )
    segments = F.array_append(
        F.transform(spans, _cut_from_blocks), F.substr("row.text", F.col("tail") + 1)
    )
    joined_df = joined_df.withColumn("text", F.array_join(segments, placeholder))
    redacted_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)
        )
    return joined_df.select(
        F.inline(
            F.array(F.when(spans.isNotNull(), redacted_row).otherwise(F.col("row")))
        )
    )


def _find_rule_matches(
    rule: DetectionRule, number: int, should_scan: Column | None = None
) -> Column:
    """Return a rule's matches in ``text``: each end offset relative to the previous one, and match and value lengths."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    if should_scan is None:
        should_scan = reduce(operator.or_, map(text.contains, rule.hints)) & text.rlike(
            rule.pattern
        )
    matches = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("skipped"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, 1).alias("value"),
    )

    def to_match_struct(match: Column, ordinal: Column) -> Column:
        end_delta = F.length(match.skipped) + F.length(match.whole)
        sizes = F.length(match.whole).alias("match_size"), F.length(match.value).alias(
            "size"
        )
        return F.struct(
            F.lit(number).alias("rule"),
            ordinal.alias("ordinal"),
            end_delta.alias("step"),
            *sizes,
        )

    return F.when(should_scan, F.transform(matches, to_match_struct)).otherwise(
        F.array()
    )


def _locate_candidates(
    documents: DataFrame, rules: tuple[DetectionRule, ...]
) -> DataFrame:
    """Return all candidates with their positions and scopes. Only lengths are shuffled, never the text."""

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in (*rules, _SCOPE_START)])[
            F.col("rule")
        ].alias(field)

    candidates = F.concat(
        *(_find_rule_matches(rule, number) for number, rule in enumerate(rules))
    )
    scanned = documents.select(document_key(), text_or_empty()).withColumn(
        "candidates", candidates
    )
    scope_starts = _find_rule_matches(
        _SCOPE_START, len(rules), F.size("candidates") > 0
    )
    matches = scanned.select(
        "document", F.inline(F.concat("candidates", scope_starts))
    ).distinct()
    end = (
        F.sum("step")
        .over(Window.partitionBy("document", "rule").orderBy("ordinal"))
        .cast("int")
    )
    starts = F.expr("end - size AS start"), F.expr("end - match_size AS match_start")
    spans = (
        matches.withColumn("end", end)
        .filter(F.col("size") >= get_rule_field("min_length"))
        .select(
            "document",
            "rule",
            *map(get_rule_field, ("kind", "role", "strong")),
            *starts,
            "end",
        )
    )
    position_window = Window.partitionBy("document").orderBy(
        "start", F.desc("end"), "rule"
    )
    prev_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumns(
            {
                "scope": F.count_if(F.col("role") == "scope").over(position_window),
                "reached": prev_max_end,
            }
        )
        .filter(
            (F.col("role") != "scope")
            & (F.col("strong") | (F.col("end") > F.coalesce("reached", F.lit(0))))
        )
        .drop("reached")
    )


def _cut_from_blocks(span: Column) -> Column:
    block_indices = F.sequence(
        *(
            F.floor(offset / _BLOCK_CHARS).cast("int")
            for offset in (span.start, span.end)
        )
    )
    block_text = F.array_join(
        F.transform(block_indices, lambda number: F.get("blocks", number)), ""
    )
    return F.substr(block_text, span.start % _BLOCK_CHARS + 1, span.end - span.start)
