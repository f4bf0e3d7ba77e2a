"""Secret scans with built-in functions only.

Three patterns find credentials of known shape.  A fourth finder looks for
random strings: runs of token characters over which a window slides, one
character at a time.  Only the counts of the character that leaves and of the
one that enters change the window's Shannon entropy, so it is updated, not
computed anew.  A run is reported when a window's entropy reaches the
threshold of the run's character class, unless an allow-list pattern fits it.
Paths and names of several words have high entropy too, so their words, which
common letter pairs tell from random strings, are left out first.

Positions count code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adresreg.llm.tables import read_table

# kind, pattern, group whose length counts, least length
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    # A run of 16 or more is what "one or more, then at least 16 long" finds;
    # looking back spares a search from every character of shorter runs.
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)

WINDOW = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
# A candidate's class, the pattern of its strings, and the bits per character of a random window.
CLASSES = (
    ("hexadecimal", r"^[0-9A-Fa-f]+$", 3.2),
    ("mixed", r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+$", 3.9),
    ("letters of one case", r"^([^0-9A-Z]+|[^0-9a-z]+)$", 3.2),
    ("letters", r"^[^0-9]+$", 3.6),
    ("digits and letters of one case", r"^", 3.4),
)
UUID = r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
# Placeholders that look random or long but aren't secret.
PLACEHOLDER = r"(?i)(example|placeholder|changeme|x{4,}|abcdef0123(456789)?|0123456789)"
SEPARATOR = "[/_=+-]"
# Candidates that may consist of words: paths, and those without digits, capitals or small letters.
WORDY = r"/.*/|^[^0-9]+$|^[^A-Z]+$|^[^a-z]+$"
# Letter pairs that make up most of a word in English, German, French, Spanish
# or Dutch, but only a sixth of random letters.
PAIRS = """ac ad ai al am an ar as at be ca ce ch ci co ct de di do ea ec ed ee ei el em en er es et fo ge ha he hi ho
    ic ie il in io is it la le li ll lo ma me mi mo na nc nd ne ng ni no ns nt of ol om on or os ou pa pe po pr qu ra
    re ri ro rs rt sa sc se sh si so ss st su ta te th ti to tr ts tu ue ul un ur us ut ve vi wa we wi""".split()
COMMON = 0.4   # least share of such pairs in a word
STRETCH = 256  # characters whose windows are looked at together

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
CHUNK = 64


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used;
    an expression within a loop would be worked out for every element."""
    return F.transform(F.array(value), use)[0]


def _scan(items: Column, carry: Column, out_type: str, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """An array of what ``step`` puts out for the ``items`` in order.

    ``step`` turns what is carried along and an item into the next carry, an
    output and whether to keep it.  Outputs are gathered in chunks, as adding
    to an array copies it."""
    def empty(kind: str) -> Column:
        return F.expr(f"cast(array() as array<{kind}>)")

    def one(state: Column, item: Column) -> Column:
        following, out, keep = step(state["carry"], item)
        return F.struct(following.alias("carry"), F.when(keep, F.array_append(state["out"], out)).otherwise(state["out"]).alias("out"))

    def chunk(state: Column, k: Column) -> Column:
        some = F.aggregate(F.slice(items, k * CHUNK + 1, CHUNK),
                           F.struct(state["carry"].alias("carry"), empty(out_type).alias("out")), one)
        return _once(some, lambda found: F.struct(
            found["carry"].alias("carry"), F.array_append(state["out"], found["out"]).alias("out")))

    chunks = F.when(F.size(items) > 0, F.sequence(F.lit(0), F.floor((F.size(items) - 1) / CHUNK).cast("int")))
    start = F.struct(carry.alias("carry"), empty(f"array<{out_type}>").alias("out"))
    return F.coalesce(F.flatten(F.aggregate(chunks, start, chunk, lambda state: state["out"])), empty(out_type))


def _spans(found: Column, pieces: Column, kind: str, rank: int, keep: Callable[[Column], Column]) -> Column:
    """The spans of the matches ``found`` for which ``keep`` holds.

    ``pieces`` is the text split at the matches, so the lengths of pieces and
    matches add up to every match's position.
    """
    def locate(split: Column) -> Column:
        def add(at: Column, k: Column) -> tuple[Column, Column, Column]:
            match = F.get(split["found"], k)
            begin = at + F.length(F.get(split["pieces"], k))
            end = begin + F.length(match)
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))
            return end, span, keep(match)

        return _once(F.sequence(F.lit(0), F.size(split["found"]) - 1), lambda places: _scan(places, F.lit(0), SPAN, add))

    return F.when(F.size(found) > 0, _once(F.struct(found.alias("found"), pieces.alias("pieces")), locate)).otherwise(
        F.expr(f"cast(array() as array<{SPAN}>)"))


def _share(count: Column) -> Column:
    """A character's part in the entropy sum: count * log2(count)."""
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    neighbouring characters of ``text``, which is at least that long."""
    first = F.substring(text, 1, window)
    total = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0),
                        lambda s, c: s + _share(_count(first, c).cast("double")))
    start = F.struct(total.alias("sum"), total.alias("least"))

    def slide(state: Column, k: Column) -> Column:
        old = F.substring(text, k, window)
        out, new = F.substring(text, k, 1), F.substring(text, k + window, 1)
        leaves, enters = _count(old, out).cast("double"), _count(old, new).cast("double")
        changed = (state["sum"] - _share(leaves) + _share(leaves - 1) - _share(enters) + _share(enters + 1))
        now = F.when(out == new, state["sum"]).otherwise(changed)
        return F.struct(now.alias("sum"), F.least(state["least"], now).alias("least"))

    places = F.when(F.length(text) > window, F.sequence(F.lit(1), F.length(text) - window)).otherwise(
        F.expr("cast(array() as array<int>)"))
    return F.aggregate(places, start, slide, lambda s: F.log2(F.lit(float(window))) - s["least"] / window)


def _without_words(match: Column) -> Column:
    """A candidate without the numbers and words between its separators."""
    def is_word(part: Column) -> Column:
        pairs = F.regexp_count(F.lower(part), F.lit(f"(?=({'|'.join(PAIRS)}))"))
        return part.rlike("^[0-9]+$") | ((part != "") & (pairs >= COMMON * (F.length(part) - 1)))

    parts = F.split(match, SEPARATOR, -1)
    return F.array_join(F.filter(parts, lambda part: ~is_word(part)), "/")


def _without_allowed(match: Column) -> Column:
    """A candidate without what the allow-list names.  Only the part between
    separators that holds a placeholder goes, and of that only the placeholder
    if the rest is long enough to be a secret itself."""
    def tidy(part: Column) -> Column:
        rest = F.regexp_replace(part, PLACEHOLDER, "")
        return F.when(rest == part, part).when(F.length(rest) >= WINDOW, rest).otherwise("")

    parts = F.split(F.regexp_replace(match, UUID, ""), SEPARATOR, -1)
    return F.when(match.rlike(f"{UUID}|{PLACEHOLDER}"), F.array_join(F.transform(parts, tidy), "/")).otherwise(match)


def _random(match: Column) -> Column:
    """Whether a candidate is random enough for its class, allowed parts aside."""

    def reaches(text: Column) -> Column:
        bits = F.lit(None).cast("double")
        for _name, pattern, threshold in reversed(CLASSES):
            bits = F.when(text.rlike(pattern), threshold).otherwise(bits)
        starts = F.sequence(F.lit(1), F.length(text) - WINDOW + 1, F.lit(STRETCH - WINDOW + 1))
        stretches = F.transform(starts, lambda at: F.substring(text, at, STRETCH))
        return F.when(F.length(text) >= WINDOW, F.exists(F.array(bits), lambda least: F.exists(
            stretches, lambda stretch: highest_entropy(stretch) >= least))).otherwise(False)

    # As the only element of an array, a value is worked out once.
    return F.exists(F.array(_without_allowed(match)), lambda rest: F.exists(
        F.array(F.when(rest.rlike(WORDY), _without_words(rest)).otherwise(rest)), reaches))


def _long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
    return lambda match: F.length(F.regexp_extract(match, pattern, group) if group else match) >= least


def _clear_of_known(spans: Column) -> Column:
    """Sorted spans without those of random strings that touch a known shape:
    one that began before, or one that begins later, which a second look from
    the end finds."""
    def known(s: Column) -> Column:
        return s["kind"] != "entropy"

    forward = _scan(spans, F.lit(-1), SPAN, lambda end, s: (
        F.when(known(s), F.greatest(end, s["end"])).otherwise(end), s, known(s) | (end <= s["start"])))
    return F.reverse(_once(F.reverse(forward), lambda spans: _scan(spans, F.lit(2**31 - 1), SPAN, lambda start, s: (
        F.when(known(s), s["start"]).otherwise(start), s, known(s) | (s["end"] <= start)))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(row, text, known, spans): every row of ``docs``, its text, the matches
    of known shapes in it and all secrets, both in order.

    Null and empty texts have none.  A random string that touches a match of
    a known shape is not reported again.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    finders = [(kind, pattern, _long_enough(pattern, group, least)) for kind, pattern, group, least in PATTERNS]
    finders.append(("entropy", CANDIDATE, _random))
    # Matches and pieces are columns of their own, so that they are found once
    # and not again for every match.  Most texts have no match to split at.
    found = docs.select(F.struct("*").alias("row"), text.alias("text"), *(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias(f"found{n}") for n, (_, pattern, _) in enumerate(finders)))
    split = found.withColumns({f"pieces{n}": F.when(F.size(f"found{n}") > 0, F.split("text", pattern, -1))
                               for n, (_, pattern, _) in enumerate(finders)})
    spans = [_spans(F.col(f"found{n}"), F.col(f"pieces{n}"), kind, n, keep) for n, (kind, _, keep) in enumerate(finders)]
    known = split.select("row", "text", F.array_sort(F.concat(*spans[:-1])).alias("known"), spans[-1].alias("random"))
    every = F.when(F.size("random") == 0, F.col("known")).when(F.size("known") == 0, F.col("random")).otherwise(
        _once(F.array_sort(F.concat("known", "random")), _clear_of_known))
    return known.select("row", "text", "known", every.alias("spans"))


def _listing(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: matches of each known shape, their digest, and all spans."""
    def number(kind):
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs.select("doc_id", "text")).select(
        "row.doc_id", *(number(p[0]) for p in PATTERNS),
        F.sha2(_listing("known"), 256).alias("base_sha256"), _listing("spans").alias("spans"))


def redact_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mask``; secrets that
    overlap are replaced together.  ``n_chars`` follows the new text."""
    def before(at: Column, s: Column) -> tuple[Column, Column, Column]:
        kept = F.concat(F.substring(F.col("text"), at + 1, s["start"] - at), F.lit(mask))
        return F.greatest(at, s["end"]), kept, at <= s["start"]

    clean = F.concat(F.array_join(_scan(F.col("spans"), F.lit(0), "string", before), ""),
                     F.substring(F.col("text"), F.array_max("spans.end") + 1, F.length("text")))
    found = find_secrets(docs).select("row", F.when(F.size("spans") > 0, clean).alias("clean"))
    new = {"text": F.coalesce("clean", "row.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.length("clean"), F.col("row.n_chars"))
    return found.select(*(new.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document's whole text."""
    return secret_report(read_table(spark, folder, "documents"))
