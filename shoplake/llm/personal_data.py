"""Finds personal data in texts: rules with checks, and boosted trees for what
only looks like it.

E-mail addresses, IP addresses, card and phone numbers that pass their checks
are always reported.  Generators with a high recall propose further spans that
may overlap them: digit groups, handles, and long strings of letters and digits,
as keys and tokens are.  Boosted trees learn from format and context which
proposals usually are personal data.  The positive examples are digit groups and
handles that coincide with a checked span, and strings that a name such as
"token" or "password" introduces.  The features leave out these marks, such as a
leading plus sign or the name, so that the trees carry over to spans that lack
them.  A proposal is reported when its score reaches a threshold calibrated to a
given precision.

Everything runs as Spark expressions.  The trees are fitted from a table of
feature combinations, at most ``2 ** len(FEATURES)`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.boosting import Cell, calibrated_threshold, fit_trees, tree_scores
from shoplake.llm.common import read_corpus_table, stored

PRECISION = 0.95

# Possessive quantifiers and the conditions on the character before keep each
# search linear in the length of the text.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?:\G|(?<![0-9])(?<![0-9][ -]))[0-9](?:[ -]?[0-9]){11,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_NUMBER = r"(?<![0-9A-Za-z])(?<![0-9][ .-])[0-9](?:[ ().-]{0,2}[0-9]){8,}+(?![0-9A-Za-z])"
_HANDLE = r"(?<![^\s<(])[^\s@<>()]{1,64}+@[^\s@<>()]{1,255}+"
_SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
_SECRET_NAME = r"(?i)(?:token|secret|passw|pwd|credential|auth|api.?key|access.?key|private.?key)[a-z_]*+[\"']? ?[=:] ?[\"']?$"

KINDS = ("email", "ip", "card", "phone", "number", "handle", "secret")
_CUES = r"(?i)(?:mail|phone|call|tel|fax|mobile|contact|card|visa|account|write|reach)[^\n]{0,12}$"

#: Yes-or-no features of a proposed span, its text and the 24 characters before.
FEATURES = {
    "at sign": lambda span, before: F.contains(span, F.lit("@")),
    "over 11 digits": lambda span, before: _digits(span) > 11,
    "over 15 digits": lambda span, before: _digits(span) > 15,
    "brackets": lambda span, before: F.contains(span, F.lit("(")),
    "hyphen": lambda span, before: F.contains(span, F.lit("-")),
    "space": lambda span, before: F.contains(span, F.lit(" ")),
    "dot": lambda span, before: F.contains(span, F.lit(".")),
    "dotted end": lambda span, before: span.rlike(r"\.[A-Za-z]{2,}$"),
    "hexadecimal": lambda span, before: span.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"),
    "letters": lambda span, before: span.rlike("[A-Za-z]"),
    "cue before": lambda span, before: before.rlike(_CUES),
    "word before": lambda span, before: before.rlike(r"[a-z] \+?$"),
    "assignment before": lambda span, before: before.rlike(r"[=:\"'/] ?$"),
}


def _digits(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^0-9]", ""))


def _spans(text: Column, pattern: str, needs: str) -> Column:
    """``start, end, span`` of all matches from left to right, in code points.
    A text without a match of ``needs`` is not searched.

    The pieces between matches give the positions."""
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    pieces = F.split(text, pattern, -1)
    empty = F.expr("CAST(array() AS array<struct<start: int, end: int, span: string>>)")

    def next_span(found: Column, pair: Column) -> Column:
        start = F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)) + F.length(pair["piece"])
        return F.concat(found, F.array(F.struct(
            start.cast("int").alias("start"), (start + F.length(pair["span"])).cast("int").alias("end"), pair["span"].alias("span")
        )))

    pairs = F.zip_with(matches, F.slice(pieces, 1, F.size(matches)), lambda span, piece: F.struct(span.alias("span"), piece.alias("piece")))
    return F.when(text.rlike(needs), F.aggregate(pairs, empty, next_span)).otherwise(empty)


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    def weighted(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = digit * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda sum, place: sum + weighted(place))
    return total % 10 == 0


def _is_card(span: Column) -> Column:
    digits = F.regexp_replace(span, "[^0-9]", "")
    return F.when(F.length(digits).between(12, 19), _passes_luhn(digits)).otherwise(False)


_IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def checked_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind that pass the kind's check, by kind."""
    return {
        "email": _spans(text, _EMAIL, "@"),
        "ip": F.filter(_spans(text, _IP, r"[0-9]\.[0-9]"), lambda s: s["span"].rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")),
        "card": F.filter(_spans(text, _CARD, r"[0-9][ -]?[0-9][ -]?[0-9]"), lambda s: _is_card(s["span"])),
        "phone": F.filter(_spans(text, _PHONE, r"\+[0-9]"), lambda s: _digits(s["span"]).between(9, 15)),
    }


def _proposals(text: Column, checked: Column) -> Column:
    """``start, end, kind, features, checked, positive`` of the generators'
    spans: whether they overlap a checked span, and whether they are examples of
    personal data."""
    def described(kind: str):
        def describe(s: Column) -> Column:
            before = F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24)))
            bits = sum((F.when(test(s["span"], before), 1 << i).otherwise(0) for i, test in enumerate(FEATURES.values())), F.lit(0))
            overlaps = F.exists(checked, lambda c: (c["start"] < s["end"]) & (s["start"] < c["end"]))
            positive = before.rlike(_SECRET_NAME) if kind == "secret" else overlaps
            return F.struct(
                s["start"].alias("start"), s["end"].alias("end"), F.lit(KINDS.index(kind)).alias("kind"),
                bits.alias("features"), overlaps.alias("checked"), positive.alias("positive"),
            )
        return describe

    return F.concat(
        F.transform(_spans(text, _NUMBER, r"[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9]"), described("number")),
        F.transform(_spans(text, _HANDLE, "@"), described("handle")),
        F.transform(_spans(text, _SECRET, "[0-9][A-Za-z]|[A-Za-z][0-9]"), described("secret")),
    )


def _of_kind(kind: str) -> Column:
    """The spans in the column named ``kind`` as ``start, kind, end``."""
    number = F.lit(KINDS.index(kind))
    return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), number.alias("kind"), s["end"].alias("end")))


def find_personal_data(documents: DataFrame, precision: float = PRECISION, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, checked, spans`` for every document: arrays of ``start, kind,
    end`` in order, where ``kind`` is a place in ``KINDS`` and positions count
    code points.  ``spans`` holds the checked ones and those the trees chose.

    A null text counts as empty.  Other columns are ignored, and repeated rows
    give repeated results.
    """
    text = F.col("text")
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    by_kind = texts.select("id", "text", *[column.alias(kind) for kind, column in checked_spans(text).items()])
    merged = F.array_sort(F.concat(*[_of_kind(kind) for kind in KINDS[:4]]))
    found = stored(
        by_kind.select("id", "text", merged.alias("checked")).select("id", "checked", _proposals(text, F.col("checked")).alias("proposed")),
        "personal-data",
    )
    counts = (
        found.select(F.explode("proposed").alias("p")).groupBy("p.features")
        .agg(F.count("*").alias("rows"), F.count_if("p.positive").alias("positive")).collect()
    )
    cells = sorted(Cell(row["features"], row["rows"], row["positive"]) for row in counts)
    trees = fit_trees(cells, len(FEATURES))
    threshold = calibrated_threshold(cells, trees, precision)
    chosen = F.filter("proposed", lambda p: ~p["checked"] & (tree_scores(trees, p["features"]) >= threshold - 1e-9))
    added = F.transform(chosen, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
    return found.select(F.col("id").alias(id_column), "checked", F.array_sort(F.concat("checked", added)).alias("spans"))


def span_list(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the
    checked spans, and all spans."""
    count = lambda kind: F.size(F.filter("checked", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_corpus_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(span_list("checked"), 256).alias("base_sha256"), span_list("spans").alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )
