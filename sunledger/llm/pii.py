"""PII detection and redaction using regex rules and bootstrapped context patterns.

Regex rules match email addresses, IP addresses, card numbers and phone numbers. These matches and
explicit credentials are the seeds. The words around a seed form a lexical pattern, and patterns and
candidate identifiers form a bipartite graph. Each iteration trusts the patterns whose values are mostly
known PII, then promotes their other values to known PII, as in Snowball (Agichtein and Gravano, 2000).
Only built-in Spark functions are used, and span detection shuffles only the matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    exp,
    explode,
    forall,
    inline,
    isnull,
    length,
    lit,
    log1p,
    lower,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
)

from sunledger.llm.columns import DOCUMENT_KEY, document_key, let, unpack_rows, pack_row
from sunledger.llm.scratch import store
from sunledger.operators.rows import any_of, join_null_safe, union_all

# The lookbehinds and possessive quantifiers don't change what matches. They prevent quadratic
# backtracking on long runs of letters and stack overflows on long runs of digits.
PII_RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Well-known API key formats. These keys don't always contain a digit.
API_KEY_PATTERNS = (
    r"AKIA[A-Z0-9]{16}",
    r"gh[pousr]_[A-Za-z0-9]{36}",
    r"xox[abp]-[A-Za-z0-9-]{20,}",
)
_API_KEY_PATTERN = f"(?:{'|'.join(API_KEY_PATTERNS)})"

# Candidate identifiers: digit groups, an API key, or a token of six or more characters with a digit or an @.
CANDIDATE_PATTERN = (
    r"(?<![\w@%+./-])"
    r"(?:\(?[0-9]{2,4}\)?(?:[\x20.-][0-9]{2,4}){2,5}(?![\w@]|[./-]\w)|(?=[\w%+./-]*?[0-9@])[\w@%+./-]{5,}\w"
    rf"|{_API_KEY_PATTERN}(?!\w))"
)

# Negative examples for pattern scoring: dates, year ranges, decimals, versions and invalid card numbers.
NON_PII_PATTERN = (
    r"^(?:[0-9]{4}[/-][0-9]{1,2}[/-][0-9]{1,2}|[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{2,4}|[12][0-9]{3}-[12][0-9]{3}"
    r"|[0-9]++\.[0-9]++|v?[0-9]{1,3}(?:\.[0-9]{1,3}){2,3}|[0-9](?:[\x20-]?[0-9]){12,18})$"
)

# A candidate is classified as a `secret` if it follows one of these labels or matches an API key format.
CREDENTIAL_LABEL_PATTERN = (
    r"""(?:password|passwd|secret|token|api[ _-]?key)["']? ?[:=] ?["']?\n"""
)

# Values specific enough to match in any context: at least nine digits, or at least ten characters including a letter.
DISTINCTIVE_VALUE_PATTERN = r"^(?:(?:[^0-9]*+[0-9]){9}|(?=[^A-Za-z]*+[A-Za-z]).{10})"

# The kind assigned to a value whose pattern matches several kinds of PII.
MIXED_KIND = "identifier"

_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for selecting trusted patterns.

    Attributes:
        iterations: Maximum number of rounds of scoring patterns and promoting their values.
        min_support: Minimum number of distinct known values a trusted pattern must match.
        min_confidence: Minimum weighted fraction of a trusted pattern's values that must be known.
        unknown_weight: Penalty weight of a value that isn't known yet.
        counter_weight: Penalty weight of a negative example.
    """

    iterations: int = 3
    min_support: int = 5
    min_confidence: float = 0.8
    unknown_weight: float = 0.5
    counter_weight: float = 2.0


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    method: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return `doc_id` and the PII `spans` for each input row, with spans sorted by start offset.

    Each span has `start` and `end` (code points, end exclusive), `kind`, `confidence`, `byte_start`,
    `byte_end` and `byte_gap` (distance from earlier spans). `found_by` is `rule`, `credential` (an explicit
    credential), `seed` (another occurrence of a seed value) or `pattern` (a learned pattern). Credentials and
    pattern matches are flagged in other contexts only if they are distinctive. Only spans from different
    rules can overlap. `seeds` optionally supplies additional known identifiers as `value` and `kind`.

    Null or empty text has no spans, and runtime is linear in text length. Duplicate rows get identical
    spans and count once toward a pattern's support. Null ids are treated like any other id.
    """
    return _with_spans(docs.select(*document_key()), docs, seeds, method).select(
        "doc_id", "spans"
    )


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    method: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`, keeping all columns.

    Overlapping spans are merged. `n_chars`, if present, is recomputed for redacted rows. Null text stays null.
    """
    rows = _with_spans(
        docs.filter(_may_contain_pii()).select(*document_key(), pack_row()),
        docs,
        seeds,
        method,
    )
    has_spans = size("spans") > 0
    text = when(has_spans, _mask_spans(col("row.text"), col("spans"))).otherwise(
        col("row.text")
    )
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(has_spans, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(rows.withColumn("text", text), updates).union(
        docs.filter(~_may_contain_pii())
    )


def _may_contain_pii() -> Column:
    """Check for a digit, an @ or an API key. Every match needs one, so other texts skip the scan and join."""
    return any_of(
        col("text").rlike(pattern) for pattern in ("[0-9@]", *API_KEY_PATTERNS)
    ).eqNullSafe(True)


def _with_spans(
    rows: DataFrame, docs: DataFrame, seeds: DataFrame | None, method: BootstrapConfig
) -> DataFrame:
    spans = _classify_mentions(
        store(_extract_mentions(docs), "mentions"), seeds, method
    )
    span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end", "kind")
    prev_max_end = F.max("byte_end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn(
        "byte_gap", col("byte_start") - coalesce(prev_max_end, lit(0))
    )
    span = struct(
        "start",
        "end",
        "kind",
        "found_by",
        "confidence",
        "byte_start",
        "byte_end",
        "byte_gap",
    )
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    joined = join_null_safe(rows, store(spans_by_doc, "spans"), DOCUMENT_KEY, "left")
    return joined.withColumn("spans", coalesce("spans", array()))


def _classify_mentions(
    mentions: DataFrame, extra_seeds: DataFrame | None, method: BootstrapConfig
) -> DataFrame:
    """Return the mentions classified as PII, with their `kind`, `found_by` and `confidence`."""
    has_credential_label = exists(
        "patterns", lambda pattern: pattern.rlike(CREDENTIAL_LABEL_PATTERN)
    )
    is_explicit = (
        col("kind").isNotNull()
        | col("value").rlike(f"^{_API_KEY_PATTERN}$")
        | has_credential_label
    )
    is_distinctive = col("value").rlike(DISTINCTIVE_VALUE_PATTERN) & ~col(
        "value"
    ).rlike(NON_PII_PATTERN)
    found_by = when(isnull("kind"), "credential").otherwise("rule")
    explicit_matches = mentions.filter(is_explicit).withColumns(
        {
            "found_by": found_by,
            "kind": coalesce("kind", lit("secret")),
            "confidence": lit(1.0),
        }
    )
    seeds = explicit_matches.filter(
        (col("found_by") == "rule") | is_distinctive
    ).select("value", "kind")
    if extra_seeds is not None:
        seeds = seeds.union(
            extra_seeds.select("value", coalesce("kind", lit(MIXED_KIND)))
        )
    mention_patterns = mentions.withColumn("pattern", explode("patterns"))
    graph = store(
        mention_patterns.select("pattern", "value").distinct(), "pattern-graph"
    )
    known, trusted = bootstrap(
        graph, seeds.groupBy("value").agg(F.min("kind").alias("kind")), method
    )

    applies_globally = (col("found_by") == "seed") | is_distinctive
    global_matches = (
        mentions.filter(~is_explicit)
        .drop("kind")
        .join(known.filter(applies_globally), "value")
    )
    context_matches = (
        mention_patterns.filter(~is_explicit)
        .drop("kind")
        .join(known.filter(~applies_globally), "value")
    )
    return union_all(
        [
            explicit_matches,
            global_matches,
            context_matches.join(trusted, "pattern", "left_semi")
            .drop("pattern")
            .distinct(),
        ]
    )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return valid rule matches, plus candidates (with a null `kind`) that don't overlap any of them."""
    offset_window = (
        Window.partitionBy(*DOCUMENT_KEY, "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches = (
        _extract_matches(docs)
        .distinct()
        .repartition(*DOCUMENT_KEY)
        .withColumns(
            {
                "end": F.sum("chars").over(offset_window),
                "byte_end": F.sum("bytes").over(offset_window),
            }
        )
        .withColumn("start", col("end") - length("value"))
        .withColumn("byte_start", col("byte_end") - octet_length("value"))
        .filter(_is_valid_match(col("kind"), col("value")))
    )
    is_rule_match = col("kind").isNotNull()
    running_window = Window.partitionBy(*DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_rule_end = F.max(when(is_rule_match, col("end"))).over(
        running_window.orderBy("start", desc("kind"))
    )
    next_rule_start = F.min(when(is_rule_match, col("start"))).over(
        running_window.orderBy(desc("start"))
    )
    overlaps = (
        (prev_rule_end > col("start")) | (next_rule_start < col("end"))
    ).eqNullSafe(True)
    mentions = matches.withColumn("overlaps", overlaps).filter(
        is_rule_match | ~col("overlaps")
    )
    return mentions.drop("number", "chars", "bytes", "overlaps")


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Return each match with its context patterns and its end offset from the end of the previous match of its kind."""

    def scan(kind: str | None, pattern: str) -> Column:
        return struct(
            lit(kind).cast("string").alias("kind"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
            split("text", pattern).alias("before"),
        )

    scans = array(
        *(
            scan(kind, pattern)
            for kind, pattern in {**PII_RULES, None: CANDIDATE_PATTERN}.items()
        )
    )
    after = F.slice("before", 2, size("before")).alias("after")
    return (
        docs.filter(_may_contain_pii())
        .select(*document_key(), "text")
        .select(*DOCUMENT_KEY, inline(scans))
        .filter(size("value") > 0)
        .select(
            *DOCUMENT_KEY,
            "kind",
            posexplode(arrays_zip("value", "before", after)).alias("number", "match"),
        )
        .filter(col("match.value").isNotNull())
        .select(
            *DOCUMENT_KEY,
            "kind",
            "number",
            "match.value",
            (length("match.before") + length("match.value")).alias("chars"),
            (octet_length("match.before") + octet_length("match.value")).alias("bytes"),
            _context_patterns(col("match.before"), col("match.after")).alias(
                "patterns"
            ),
        )
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from a match's line: the previous word, previous two words, next word, and one on each side."""

    def normalize(context: Column) -> Column:
        return regexp_replace(
            regexp_replace(lower(context), "[0-9]+", "0"), r"\h+", " "
        )

    def build_pattern(left: Column | None, right: Column | None) -> Column:
        prefix, suffix = (
            lit("") if side is None else when(side != "", side)
            for side in (left, right)
        )
        return concat(prefix, lit("\n"), suffix)

    before = normalize(F.right(before, lit(_CONTEXT_CHARS)))
    after = normalize(F.left(after, lit(_CONTEXT_CHARS)))
    prev_word = regexp_extract(before, r"\p{L}++[^\p{L}\n]*+\z", 0)
    prev_two_words = regexp_extract(
        before, r"\p{L}++[^\p{L}\n]++\p{L}++[^\p{L}\n]*+\z", 0
    )
    next_word = regexp_extract(after, r"\A[^\p{L}\n]*+\p{L}++", 0)
    contexts = [
        (prev_word, None),
        (prev_two_words, None),
        (None, next_word),
        (prev_word, next_word),
    ]
    return array_compact(
        array(*(build_pattern(left, right) for left, right in contexts))
    )


def _is_valid_match(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    is_valid_ip = forall(
        split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )
    return (
        when(kind == "ip", is_valid_ip)
        .when(
            kind == "card",
            when(length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    weighted = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    return (
        aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        % 10
        == 0
    )


def bootstrap(
    graph: DataFrame, seeds: DataFrame, method: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Iteratively score a materialized (`pattern`, `value`) graph, starting from (`value`, `kind`) seeds.

    Returns the known values, with `kind`, `confidence` and `found_by`, and each `pattern` trusted in any iteration.
    """
    known = store(
        seeds.withColumns({"confidence": lit(1.0), "found_by": lit("seed")}), "seeds"
    )
    promotable = graph.filter(~col("value").rlike(NON_PII_PATTERN))
    all_trusted = graph.select("pattern").limit(0)
    for _ in range(method.iterations):
        trusted = store(_select_trusted_patterns(graph, known, method), "trusted")
        all_trusted = all_trusted.union(trusted.select("pattern"))
        candidates = promotable.join(known, "value", "left_anti").join(
            trusted, "pattern"
        )
        # Combine patterns as independent evidence (noisy-OR) and take the kind from the most confident one.
        promoted = candidates.groupBy("value").agg(
            F.max(struct("confidence", "kind"))["kind"].alias("kind"),
            (1 - exp(_deterministic_sum(log1p(-col("confidence"))))).alias(
                "confidence"
            ),
            lit("pattern").alias("found_by"),
        )
        promoted = store(promoted, "promoted")
        if promoted.isEmpty():
            break
        known = known.unionByName(promoted)
    return known, all_trusted


def _select_trusted_patterns(
    graph: DataFrame, known: DataFrame, method: BootstrapConfig
) -> DataFrame:
    """Return patterns that meet the support and confidence thresholds, with their `confidence` and inferred `kind`."""
    weight = (
        when(col("kind").isNotNull(), 1.0)
        .when(col("value").rlike(NON_PII_PATTERN), method.counter_weight)
        .otherwise(method.unknown_weight)
    )
    stats_by_kind = (
        graph.join(known, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            count("confidence").alias("support"),
            _deterministic_sum(col("confidence")).alias("evidence"),
            _deterministic_sum(weight).alias("weight"),
        )
    )
    # Smooth the denominator by 1 so that low-support patterns can't reach full confidence.
    scored = stats_by_kind.groupBy("pattern").agg(
        F.sum("support").alias("support"),
        (
            _deterministic_sum(col("evidence"))
            / (_deterministic_sum(col("weight")) + 1)
        ).alias("confidence"),
        F.max(struct("support", "kind")).alias("commonest"),
    )
    has_dominant_kind = col("commonest.support") > method.min_confidence * col(
        "support"
    )
    kind = when(has_dominant_kind, col("commonest.kind")).otherwise(MIXED_KIND)
    is_trusted = (col("support") >= method.min_support) & (
        col("confidence") >= method.min_confidence
    )
    return scored.filter(is_trusted).select("pattern", "confidence", kind.alias("kind"))


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point, so the result is independent of row order and threshold checks are reproducible."""
    return F.sum(F.round(value * 1e6).cast("long")) / 1e6


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Uses byte offsets, which unlike character offsets resolve in constant time."""

    def mask_bytes(text_bytes: Column) -> Column:
        def render_segment(span: Column) -> Column:
            gap = substr(
                text_bytes, span["byte_start"] - span["byte_gap"] + 1, span["byte_gap"]
            ).cast("string")
            return when(
                span["byte_gap"] >= 0,
                concat(gap, lit("["), upper(span["kind"]), lit("]")),
            )

        tail = substr(text_bytes, array_max(spans["byte_end"]) + 1).cast("string")
        return concat(array_join(transform(spans, render_segment), ""), tail)

    return let(text.cast("binary"), mask_bytes)
