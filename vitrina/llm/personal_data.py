"""Finds personal data with patterns, checksums and context words, in column expressions only.

Patterns propose spans; card numbers must pass the Luhn check, IBANs their
remainder modulo 97, addresses and phone numbers their ranges.  Words shortly
before or after a span raise its score.  Kinds whose pattern also fits harmless
numbers (social security numbers) count only with such a word, or close to
another span of their kind that counts.

Spans are found by splitting the text at its matches: the lengths of the parts
give every position, so one pass of the pattern finds all.  Long texts are read in
short pieces and long arrays built in parts, so that time grows with the number of matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_LENGTH = 40
LEAST_SCORE = 0.5
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"
#: Characters of a piece of text, and elements that are handled before their results join the others.
PIECE, BLOCK = 256, 128
#: Characters of an IBAN, without spaces, and the countries that use so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """13 to 19 digits whose Luhn sum ends in 0."""
    digits = _digits(value)

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    valid = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0
    return F.when(F.length(digits).between(13, 19), valid).otherwise(F.lit(False))


def _octets(value: Column) -> Column:
    """Four numbers of at most 255; leading zeros don't count."""
    return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"))


def _phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _mod_97(value: Column) -> Column:
    """The IBAN check: the first four characters moved to the end, letters as 10 to 35, the remainder is 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(add(rest, char))) == 1


def _iban(rest: Column) -> Column:
    """The IBAN that ``rest`` starts with: as long as its country's are, or else up to the end of the run."""
    own = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])" for length, codes in IBAN_LENGTHS.items())
    return F.regexp_extract(rest, rf"^(?:{own}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+(?![A-Za-z0-9]))", 0)


def _embedded_card(rest: Column) -> Column:
    """The longest card number made of the first digit groups of ``rest``; only the last group may have fewer than three digits."""
    values = F.array(*[F.regexp_extract(rest, rf"^[0-9](?:[\x20-]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(19, 12, -1)])
    fit = F.filter(values, lambda v: v.rlike(r"^[0-9]{3,}(?:[\x20-][0-9]{3,})*(?:[\x20-][0-9]{1,2})?$") & _luhn(v))
    return F.coalesce(F.get(fit, F.lit(0)), F.lit(""))


@dataclass(frozen=True)
class Kind:
    """What a kind looks like, what confirms it, and the words that make it likelier.

    Quantifiers are possessive and patterns start only at the start of a run, so
    a very long run of digits or letters costs one pass and no recursion.
    Where a pattern shows only the start, ``whole`` reads the value from the text
    that begins there, or gives an empty text; so a false start hides no later one.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    words: str
    always: bool = True
    whole: Callable[[Column], Column] | None = None


#: More characters than any value that ``whole`` reads.
WHOLE_LENGTH = 80
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _octets, 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){12,}+", _luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone, 0.6, "phone|call|tel|mobile"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]){11})", _mod_97, 0.8,
         "iban|account|bank", always=False, whole=_iban),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda v: ~v.rlike("^(000|666|9)|-00-|-0000$"), 0.3,
         "ssn|social security", always=False),
    # Card numbers in longer runs of digits, such as before an expiry date; they start like those of a known issuer.
    Kind("embedded_card", r"(?<![0-9])(?=[3-6]|2[2-7])[0-9](?=(?:[\x20-]?[0-9]){12})", lambda v: F.lit(True), 0.6,
         "card|visa|credit|payment", always=False, whole=_embedded_card),
]
BASE = [kind.name for kind in KINDS if kind.always]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it stands in there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _pieces(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+"), F.lit(0))


def _part(pieces: Column, start: Column, length: Column | int) -> Column:
    """So many characters from ``start`` (from 0) on of the text in ``pieces``, without a walk from the text's beginning."""
    length = F.lit(length) if isinstance(length, int) else length
    first = F.floor(start / PIECE).cast("int")
    count = (F.floor((start + length) / PIECE) - first + 1).cast("int")
    return F.substring(F.array_join(F.slice(pieces, first + 1, count), ""), start - first * PIECE + 1, length)


def _fold(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]], output: str) -> Column:
    """Runs ``step`` over the items in order: from the state and an item to the next state and an array of results.

    Returns all results.  Appending to one array would copy it for every item,
    so results gather in blocks.
    """
    def inner(done: Column, item: Column) -> Column:
        following, results = step(done["state"], item)
        return F.struct(following.alias("state"), F.concat(done["out"], results).alias("out"))

    def over(values: Column) -> Column:
        def outer(done: Column, first: Column) -> Column:
            start = F.struct(done["state"].alias("state"), F.array().cast(output).alias("out"))
            return _let(F.aggregate(F.slice(values, first, F.lit(BLOCK)), start, inner), lambda block: F.struct(
                block["state"].alias("state"), F.concat(done["blocks"], F.array(block["out"])).alias("blocks")))

        start = F.struct(state.alias("state"), F.array().cast(f"array<{output}>").alias("blocks"))
        firsts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(firsts, start, outer, lambda done: F.flatten(done["blocks"]))

    return _let(items, over)


def _supported(spans: Column, score: float) -> Column:
    """The spans in reverse order; one that lies close to a likely span before it in ``spans`` gets this score at least."""
    def raised(last: Column, span: Column) -> tuple[Column, Column]:
        close = F.greatest(span["start"] - last["end"], last["start"] - span["end"]) <= CONTEXT_LENGTH
        better = F.when(close, F.greatest(span["score"], F.lit(score))).otherwise(span["score"])
        likely = better >= LEAST_SCORE
        return (F.struct(F.when(likely, span["start"]).otherwise(last["start"]).alias("start"),
                         F.when(likely, span["end"]).otherwise(last["end"]).alias("end")),
                F.array(F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), better.alias("score"))))

    far = F.lit(-CONTEXT_LENGTH - 1)
    return F.reverse(_fold(spans, F.struct(far.alias("start"), far.alias("end")), raised, SPANS))


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: kind, start, end (code points, end exclusive) and score."""
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))
    nothing = F.array().cast(SPANS)
    with_context = kind.score + (1 - kind.score) / 2

    def confirmed(given: Column) -> Column:
        pieces = given["pieces"]

        def read(done: Column, pair: Column) -> tuple[Column, Column]:
            gap, found = pair["gap"], pair["found"]
            start = done["at"] + F.length(gap)
            value = kind.whole(_part(pieces, start, WHOLE_LENGTH)) if kind.whole else found
            end = start + F.length(value)
            low = F.greatest(start - CONTEXT_LENGTH, F.lit(0))
            sides = F.concat_ws("\n", _part(pieces, low, start - low), _part(pieces, end, CONTEXT_LENGTH))
            score = F.when(sides.rlike(rf"(?i)\b(?:{kind.words})"), with_context).otherwise(kind.score)
            keep = found.isNotNull() & kind.valid(value)
            if kind.whole:  # values may overlap; one inside an earlier one doesn't count
                keep = keep & (value != "") & (end > done["until"])
            span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), score.alias("score"))
            return (F.struct(F.coalesce(start + F.length(found), start).alias("at"), F.when(keep, end).otherwise(done["until"]).alias("until")),
                    F.when(keep, F.array(span)).otherwise(nothing))

        return _fold(given["pairs"], F.struct(F.lit(0).alias("at"), F.lit(0).alias("until")), read, SPANS)

    found = _let(F.struct(_pieces(text).alias("pieces"), pairs.alias("pairs")), confirmed)
    if kind.score < LEAST_SCORE:
        found = F.filter(_supported(_supported(found, with_context), with_context), lambda s: s["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.pattern), found).otherwise(nothing)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: the personal data of each text, by kind and start.

    A NULL or empty text has no spans; repeated rows have the same; other columns are kept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("spans", F.concat(*[_spans(text, kind) for kind in KINDS])).withColumn("spans", _without_inner_cards(F.col("spans")))


def _without_inner_cards(spans: Column) -> Column:
    """``spans`` without the embedded cards that lie inside a span of another kind."""
    def outside(until: Column, span: Column) -> tuple[Column, Column]:
        is_card, end = span["kind"] == "embedded_card", -span["before"]
        kept = F.struct(span["kind"].alias("kind"), span["start"].alias("start"), end.alias("end"), span["score"].alias("score"))
        return (F.when(is_card, until).otherwise(F.greatest(until, end)),
                F.when(is_card & (end > until), F.array(kept)).otherwise(F.array().cast(SPANS)))

    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(  # of equal spans, cards come last
        s["start"].alias("start"), (-s["end"]).alias("before"), (s["kind"] == "embedded_card").alias("card"),
        s["kind"].alias("kind"), s["score"].alias("score"))))
    cards = F.exists(spans, lambda s: s["kind"] == "embedded_card")
    return F.when(cards, F.concat(F.filter(spans, lambda s: s["kind"] != "embedded_card"),
                                  _fold(ordered, F.lit(0), outside, SPANS))).otherwise(spans)


def joined(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans are replaced together by the first one's kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), s["kind"].alias("kind"))))
    rest = F.array(F.struct(F.length(text).alias("start"), F.lit(0).alias("end"), F.lit(None).cast("string").alias("kind")))

    def replaced(given: Column) -> Column:
        def add(at: Column, span: Column) -> tuple[Column, Column]:
            between = _part(given["pieces"], at, span["start"] - at)
            return F.greatest(-span["end"], at), F.when(span["start"] >= at, F.array(
                between, F.coalesce(F.concat(F.lit("<"), span["kind"], F.lit(">")), F.lit("")))).otherwise(F.array().cast("array<string>"))

        return F.array_join(_fold(given["spans"], F.lit(0), add, "array<string>"), "")

    return F.when(F.size(spans) > 0, _let(F.struct(_pieces(text).alias("pieces"), F.concat(ordered, rest).alias("spans")), replaced)).otherwise(text)


def digest(found: DataFrame) -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text."""
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))
