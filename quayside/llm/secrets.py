"""Finding credentials in texts, also those whose parts mean little alone.

Three kinds of span are certain: ``assign`` (a key such as ``password`` with its
value), ``access`` (an access key id) and ``hex`` (a long hexadecimal run).
Three more are weak: a standing 40-character ``secret``, an ``identifier`` (a
user or client name) and an ``endpoint`` (a URL or a host with port).  A weak
span is reported only when its complementary parts lie within ``reach``
characters of it: a secret needs an identity, an identifier needs a secret, and
an endpoint needs both.

Linking is an interval join inside each text: all spans are sorted once, and running
extremes along them tell how near the last and the next complementary part is.

Everything is a projection of built-in functions: no shuffle, and a text without
candidates costs one search per kind.  Texts may have any length and any number of
spans.  NULL and empty texts have no spans; repeated rows each get theirs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.tables import corpus_table, whole_text

KEY = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
ASSIGN = KEY + r"([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SECRET = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
IDENTIFIER = r"""(?i:user(?:name|_?id)?|login|client_?id|account_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
ENDPOINT = r"""[a-z][a-z0-9+.]{1,20}://[^\s"'<>]+|(?<![A-Za-z0-9.-])[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++:[0-9]{2,5}(?![0-9])"""

#: Words without which KEY and IDENTIFIER cannot match.
KEY_WORDS = ("pass", "secret", "token", "api")
IDENTIFIER_WORDS = ("user", "login", "client", "account")

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
SHORTEST_VALUE = 6
REACH = 200
MASK = "[secret]"

_SPANS = "array<struct<start:int,kind:int,stop:int,kept:boolean>>"
#: Running values are worked out in blocks of so many, and texts are cut in blocks of so many characters.
BLOCK, CUT = 256, 1 << 14


def _none() -> Column:
    return F.array().cast(_SPANS)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running results of ``add``, a sum or an extreme, over an array of whole numbers.

    An array that grows one by one is copied each time, so only blocks grow like that.
    """
    def grown(items: Column) -> Column:
        return F.aggregate(items, F.array().cast("array<int>"), lambda done, value: F.concat(done, F.array(
            F.when(F.size(done) > 0, add(F.try_element_at(done, F.lit(-1)), value)).otherwise(value))))

    def joined(parts: Column) -> Column:
        before = grown(F.transform(parts, lambda part: F.element_at(part, -1)))
        return _let(before, lambda ends: F.flatten(F.transform(parts, lambda part, k: F.when(k == 0, part).otherwise(
            F.transform(part, lambda value: add(F.get(ends, k - 1), value))))))

    blocks = F.when(F.size(values) > 0, F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda k: grown(F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))))
    return F.coalesce(_let(blocks, joined), F.array().cast("array<int>"))


def _matches(text: Column, kind: str, pattern: str, kept: Column | None = None) -> Column:
    """Spans of the leftmost matches that do not overlap, in code points.

    Their places follow from the lengths of the matches and of the pieces
    between them.  ``kept`` holds a flag for each match.
    """
    lengths = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    flags = kept if kept is not None else F.transform(lengths, lambda _: F.lit(True))
    parts = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(lengths)).alias("gap"),
                         lengths.alias("length"), flags.alias("kept"))

    def placed(found: Column) -> Column:
        stops = _let(F.transform(found, lambda part: part["gap"] + part["length"]), lambda sizes: _running(sizes, lambda a, b: a + b))
        return F.zip_with(found, stops, lambda part, stop: F.struct(
            (stop - part["length"]).alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"), part["kept"].alias("kept")))

    return F.filter(_let(parts, placed), lambda span: span["kept"]).cast(_SPANS)


def _assigns(text: Column, words: tuple[str, ...]) -> Column:
    """A cheap test that fails where nothing is assigned to a key with one of the words."""
    small = F.lower(text)
    named = small.contains(words[0])
    for word in words[1:]:
        named |= small.contains(word)
    return (text.contains("=") | text.contains(":")) & named


def certain_spans(text: Column) -> Column:
    """Unordered spans of the certain kinds.

    A key whose value has under 6 characters is passed over, together with the
    text that it covers.
    """
    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)),
                              lambda value: F.length(value) >= SHORTEST_VALUE)
    return F.concat(
        F.when(_assigns(text, KEY_WORDS), _matches(text, "assign", ASSIGN, long_enough)).otherwise(_none()),
        F.when(text.contains("AKIA"), _matches(text, "access", ACCESS)).otherwise(_none()),
        F.when(text.rlike(HEX), _matches(text, "hex", HEX)).otherwise(_none()))


def _is(span: Column, *kinds: str) -> Column:
    return span["kind"].isin([KINDS.index(k) for k in kinds])


def _close(spans: Column, kinds: tuple[str, ...], reach: int) -> Column:
    """Per sorted span, whether one of ``kinds`` lies less than ``reach`` characters away.

    Of those that start earlier, the one that stops last is nearest; of the others, the next.
    """
    far = 1 << 30
    stops = F.transform(spans, lambda s: F.when(_is(s, *kinds), s["stop"]).otherwise(-far))
    starts = F.reverse(F.transform(spans, lambda s: F.when(_is(s, *kinds), s["start"]).otherwise(far)))
    last = _let(stops, lambda values: _running(values, F.greatest))
    following = F.reverse(_let(starts, lambda values: _running(values, F.least)))
    return F.transform(F.arrays_zip(spans.alias("span"), last.alias("last"), following.alias("next")), lambda p: (
        p["last"] > p["span"]["start"] - reach) | (p["next"] < p["span"]["stop"] + reach))


def _apart(spans: Column) -> Column:
    """The sorted spans without weak ones that overlap a certain one."""
    return _let(_close(spans, KINDS[:3], 0), lambda covered: F.filter(
        spans, lambda s, k: _is(s, *KINDS[:3]) | ~F.get(covered, k)))


def _linked(spans: Column, reach: int) -> Column:
    """The sorted spans without weak ones that lack a complementary part."""
    identities, values = ("access", "identifier"), ("assign", "hex", "secret")
    return _let(_close(spans, identities, reach + 1), lambda named: _let(_close(spans, values, reach + 1), lambda valued: F.filter(
        spans, lambda s, k: _is(s, *KINDS[:3]) | (F.get(named, k) | _is(s, "identifier")) & (F.get(valued, k) | _is(s, "secret")))))


def with_secret_spans(docs: DataFrame, text: str = "text", reach: int = REACH,
                      into: str = "secret_spans") -> DataFrame:
    """``docs`` with a column of spans (start, kind, stop), ordered by start and kind."""
    body = whole_text(text)
    identified = body.contains("AKIA") | (_assigns(body, IDENTIFIER_WORDS) & body.rlike(IDENTIFIER))
    columns = docs.columns
    names = {n: _free_name(columns, n) for n in ("sure", "weak")}
    sure, weak = F.col(names["sure"]), F.col(names["weak"])
    staged = docs.withColumn(names["sure"], certain_spans(body)).withColumn(
        names["weak"], F.when(identified, F.concat(*(
            _matches(body, kind, pattern)
            for kind, pattern in (("secret", SECRET), ("identifier", IDENTIFIER), ("endpoint", ENDPOINT))
        ))).otherwise(_none()))
    linked = F.when(F.size(weak) > 0, _let(F.array_sort(F.concat(sure, weak)), lambda every: _let(
        _apart(every), lambda apart: _linked(apart, reach)))).otherwise(F.array_sort(sure))
    spans = F.transform(linked, lambda s: F.struct(
        s["start"].alias("start"), F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"),
        s["stop"].alias("stop")))
    return staged.select(*(F.col(f"`{c}`") for c in columns), spans.alias(into))


def _free_name(taken: list[str], wish: str) -> str:
    """``wish``, lengthened until no column has that name."""
    used = {c.lower() for c in taken}
    while wish.lower() in used:
        wish += "_"
    return wish


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of the certain kinds, a digest of their spans, and all spans as text."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    found = with_secret_spans(docs).select("doc_id", "secret_spans")

    def kept(*kinds: str) -> Column:
        return F.filter("secret_spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(kept(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
                        F.sha2(_listed(kept(*KINDS[:3])), 256).alias("base_sha256"),
                        _listed(F.col("secret_spans")).alias("spans"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = MASK) -> DataFrame:
    """``docs`` with every reported span of the text replaced by ``mask``.

    Spans that touch or overlap give one mask.  Texts without spans, also NULL
    ones, stay as they are, and so do all other columns.
    """
    spans_name = _free_name(docs.columns, "secret_spans")
    found, body = with_secret_spans(docs, text, into=spans_name), F.col(f"`{text}`")

    spans = F.col(spans_name)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(body) / CUT).cast("int")), lambda k: F.substring(body, k * CUT + 1, F.lit(CUT)))

    def joined(cut: Column, stops: Column) -> Column:
        def piece(start: Column, stop: Column) -> Column:
            first = F.floor(start / CUT).cast("int")
            held = F.array_join(F.slice(cut, first + 1, F.floor(stop / CUT).cast("int") - first + 1), "")
            return F.substring(held, start - first * CUT + 1, stop - start)

        def before(span: Column, k: Column) -> Column:
            at = F.when(k > 0, F.get(stops, k - 1)).otherwise(0)
            return F.when(span["start"] > at, F.concat(piece(at, span["start"]), F.lit(mask))).when(k == 0, F.lit(mask)).otherwise("")

        return F.concat(F.array_join(F.transform(spans, before), ""), piece(F.element_at(stops, -1), F.length(body)))

    masked = _let(blocks, lambda cut: _let(_let(F.transform(spans, lambda s: s["stop"]), lambda ends: _running(ends, F.greatest)),
                                           lambda stops: joined(cut, stops)))
    return found.select(*(F.when(F.size(spans) > 0, masked).otherwise(body).alias(c) if c == text else F.col(f"`{c}`")
                          for c in docs.columns))
