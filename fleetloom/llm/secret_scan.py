"""Detect credentials, including multi-part ones, using only column expressions.

Strict patterns produce the base spans, which are always reported. Weak patterns match the parts of a credential:
identifier, secret and endpoint. Each part alone is common in harmless text, so it is reported only if its scope
contains a complementary part, its partner. An interval join finds nearby partners, and a window pass over the scope in
each direction finds the rest. Blank lines and ``[section]`` headers end a scope.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    struct,
    when,
)

from fleetloom.llm.corpus import deduplicate_by_key
from fleetloom.llm.spans import SpanFinder, drop_spans_within_base, find_spans
from fleetloom.storage.workspace import materialize

# The interval join finds partners within this many characters. The value does not affect the result.
PROXIMITY_CHARACTERS = 200

_ASSIGN_OPERATOR_PATTERN = r"""["']?+ *+[:=] *+["']?+"""
_ASSIGNMENT_PATTERN = f"(?i:password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]++)"
# Documented key id formats of some providers.
_KEY_ID_PATTERN = r"\b(?:ASIA[A-Z0-9]{16}|LTAI[A-Za-z0-9]{12,20})\b"
# Setting names for each part of a credential, and placeholder values that are not real secrets.
_IDENTITY_FIELD_PATTERN = "user(?:_?name)?|login|uid|(?:client|app|key|tenant)_?id|access_?key|account_?(?:name|sid|id)"
_SECRET_FIELD_PATTERN = "pass(?:word|wd|phrase)?|pwd|pin|secret|(?:secret|private|account|access|auth)_?key|credentials?"
_HOST_FIELD_PATTERN = "host(?:_?name)?|server|endpoint"
_PLACEHOLDER_PATTERN = r"""(?i)[:=] *["']?(?:[$<{%*]|x{3}|(?:none|null|true|false|changeme|example)\z|your)"""


def _setting_pattern(name_pattern: str) -> str:
    return rf"""(?<![A-Za-z])(?i:{name_pattern}){_ASSIGN_OPERATOR_PATTERN}[^\s"',;&]{{3,}}+"""


def _has_min_length(assignment: Column) -> Column:
    return length(regexp_extract(assignment, _ASSIGNMENT_PATTERN, 1)) >= 6


def _is_not_placeholder(assignment: Column) -> Column:
    return ~assignment.rlike(_PLACEHOLDER_PATTERN)


def _looks_random(token: Column) -> Column:
    """Check whether a token switches between uppercase, lowercase and digits more often than a name or path would."""
    run_count = regexp_count(token, lit("[A-Z]++|[a-z]++|[0-9]++"))
    return token.rlike("[0-9]") & (run_count >= 0.4 * length(token))


FINDERS = (
    SpanFinder("assign", _ASSIGNMENT_PATTERN, True, ":=", _has_min_length),
    SpanFinder("access", "AKIA[A-Z0-9]{16,}+", True, ("AKIA",)),
    SpanFinder("hex", "[0-9a-f]{24,}+", True),
    SpanFinder("identifier", _KEY_ID_PATTERN, needs=("ASIA", "LTAI")),
    SpanFinder(
        "identifier",
        _setting_pattern(_IDENTITY_FIELD_PATTERN),
        needs=":=",
        valid=_is_not_placeholder,
    ),
    SpanFinder("identifier", r"(?<=://)[^\s:/@]++(?=:[^\s/@]++@)", needs=("://",)),
    SpanFinder(
        "secret", "[A-Za-z0-9+/_-]{20,}+={0,2}", needs="0123456789", valid=_looks_random
    ),
    SpanFinder(
        "secret",
        _setting_pattern(_SECRET_FIELD_PATTERN),
        needs=":=",
        valid=_is_not_placeholder,
    ),
    SpanFinder(
        "secret", r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]++(?=@)", needs=("://",)
    ),
    SpanFinder(
        "endpoint",
        r"""\b[a-z][a-z0-9+]{1,15}+://(?![^\s/@]*+@)[^\s"'<>;?]++""",
        needs=("://",),
    ),
    SpanFinder("endpoint", r"(?<=@)(?<=://[^\s/@]{1,200}@)[\w.:-]++", needs=("://",)),
    SpanFinder(
        "endpoint",
        _setting_pattern(_HOST_FIELD_PATTERN),
        needs=":=",
        valid=_is_not_placeholder,
    ),
    SpanFinder(
        "boundary",
        r"\n[ \t\r]*+(?:\n|\[[^\[\]\n]++\])",
        needs=("\n\n", "\n\r", "\n ", "\n\t", "\n["),
    ),
)
SECRET_KINDS = ("assign", "hex", "secret")
_SPAN_COLUMNS = ("doc_id", "kind", "start", "end", "base")


def find_secrets(docs: DataFrame, reach: int | None = None) -> DataFrame:
    """Return one row per span: ``doc_id``, ``kind``, ``start``, ``end``, ``base``, and the ``partner_start`` of its
    nearest complementary part, if any.

    A secret pairs with an identifier or an endpoint, and vice versa, if the two share a scope and don't overlap. The
    distance between them is unlimited unless ``reach`` sets a maximum in characters. Ties go to the earlier partner.
    Weak spans inside a base span are dropped. The result can be passed to :func:`~fleetloom.llm.spans.redact`.

    Null and empty texts have no spans, and long texts are never truncated. Rows with a null ``doc_id`` are dropped, and
    duplicate ids keep the greatest text. Other columns are ignored, and empty input gives empty output.
    """
    candidates = find_spans(deduplicate_by_key(docs.select("doc_id", "text")), FINDERS)
    spans = drop_spans_within_base(candidates.select(*_SPAN_COLUMNS))
    scope = count_if(col("kind") == "boundary").over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    parts = materialize(
        spans.withColumn("scope", scope).filter("kind <> 'boundary'"),
        "credential_parts",
    )
    paired = (
        _with_distant_partner(_with_partner(parts, PROXIMITY_CHARACTERS))
        if reach is None
        else _with_partner(parts, reach)
    )
    return paired.filter("base OR partner_start IS NOT NULL").drop("scope")


def _with_partner(parts: DataFrame, reach: int) -> DataFrame:
    """Add the ``partner_start`` of each part's nearest partner within ``reach`` characters, or null if there is none."""
    # A partner starts or ends within reach of the part's own start or end, so an equi-join on bins of that width finds
    # it. Each part joins only the few others in its bins, regardless of how many the scope contains.
    start = col("start")
    end = col("end")
    is_secret = col("kind").isin(*SECRET_KINDS)
    bin_width = reach + 1

    def explode_bins(*offsets: Column) -> Column:
        return explode(
            array_distinct(array(*(floor(offset / bin_width) for offset in offsets)))
        ).alias("bin")

    probes = parts.select(
        "*",
        (~is_secret).alias("secret"),
        explode_bins(start - reach, start, end, end + reach),
    )
    partner_span = struct(start, end).alias("other")
    candidates = parts.select(
        "doc_id",
        "scope",
        is_secret.alias("secret"),
        explode_bins(start, end),
        partner_span,
    )
    gap = greatest(col("other.start") - end, start - col("other.end"))
    nearest = F.min(when(gap.between(0, reach), struct(gap, "other.start")))["start"]
    pairs = probes.join(candidates, ["doc_id", "scope", "secret", "bin"], "left")
    return pairs.groupBy(*_SPAN_COLUMNS, "scope").agg(nearest.alias("partner_start"))


def _with_distant_partner(parts: DataFrame) -> DataFrame:
    """Fill each null ``partner_start`` with the start of the nearest partner in the whole scope.

    Parts may overlap, so starts and ends are swept as separate events: a start looks back to the latest end of a
    complementary part, and an end looks ahead to the next start of one.
    """
    start = col("start")
    end = col("end")
    is_start = col("opens")
    is_secret = col("kind").isin(*SECRET_KINDS)
    events = parts.selectExpr(
        "*", "stack(2, start, true, `end`, false) AS (place, opens)"
    )
    # Spark recomputes an unbounded following frame for every row, so the lookahead uses a reversed sort order instead.
    running_window = Window.partitionBy("doc_id", "scope").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def min_over_complements(value: Column, window: WindowSpec) -> Column:
        secret_min, non_secret_min = (
            F.min(when(cond, value)).over(window) for cond in (is_secret, ~is_secret)
        )
        return when(is_secret, non_secret_min).otherwise(secret_min)

    end_event = when(~is_start, struct((-end).alias("offset"), start))
    start_event = when(is_start, struct(start.alias("offset"), start))
    previous_partner = min_over_complements(
        end_event, running_window.orderBy("place", "opens")
    )
    next_partner = min_over_complements(
        start_event, running_window.orderBy(desc("place"), desc("opens"))
    )
    pairs = events.withColumn(
        "other", when(is_start, previous_partner).otherwise(next_partner)
    )
    gap = col("other.offset") + when(is_start, start).otherwise(-end)
    nearest = F.min(when(gap.isNotNull(), struct(gap, "other.start")))["start"]
    return pairs.groupBy(*_SPAN_COLUMNS, "scope").agg(
        coalesce(F.min("partner_start"), nearest).alias("partner_start")
    )
