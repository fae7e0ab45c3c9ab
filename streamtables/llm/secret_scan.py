"""Secrets in text by patterns and tests of randomness, in Spark expressions only.

Patterns find assignments to names like ``password``, access keys and long
hexadecimal strings. Other keys give themselves away by looking random, which
names, paths and words never quite do. For each long token an encoding is
inferred, and three tests are made of its symbols: whether all are equally
frequent (chi-squared), whether high and low ones alternate as by chance
(runs), and whether neighbours are unrelated (serial correlation). What passes
is compared with ordinary tokens of its encoding: their neighbouring letters
are mostly common pairs. Tokens are reported under control of the share of
false reports in each document, in which longer tokens, that can be judged
better, get more of the allowance.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from streamtables.llm.common import let

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
_SPAN = "array<struct<start:int,end:int,value:string>>"

# Encodings in the order in which they are tried: pattern, alphabet, and what
# ordinary tokens written in it are like. Of words, mean and spread of the
# frequency of pairs; of numbers, which have no common pairs, the share among
# all ordinary tokens of those that pass the tests. Like PAIRS they were fitted
# to 138,000 names, paths and words of 20 or more characters from software and
# its manuals; the spreads leave room for long words of other languages.
ENCODINGS = (
    ("^[0-9]+$", "0123456789", 1e-3),
    ("^[0-9a-f]+$", "0123456789abcdef", 2e-5),
    ("^[0-9A-F]+$", "0123456789ABCDEF", 2e-5),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz", (6.9, 0.5)),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", (6.4, 0.5)),
    ("^[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz", (6.9, 0.5)),
    ("^[A-Za-z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", (6.9, 0.5)),
    ("", "+-/0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz", (7.2, 0.5)),
)

# How frequent each symbol (column) is after each other one (row), from 0 to 9
# on a logarithmic scale; 6 is as frequent as by chance.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-"
PAIRS = (
    "4677457060487807088955345134443433336"
    "8576753076383375166482046155555555557"
    "7454742750775294165752034033333333337"
    "7545942170154263055553202034433343338"
    "6477555238166735488725364022332232229"
    "8566773080073483076670305055555555657"
    "6353935670075766277553202000100020009"
    "9134942170245384076852405101200020019"
    "6677656020367986157935050500100000005"
    "5030700040300040009140100000000000003"
    "8564954580165644046553502000000000009"
    "7435833280292274036676105000100000509"
    "8535831090169367025351100000000000019"
    "7177767160453494037865112003030010008"
    "4569244040369856085564521000000000006"
    "8354854570474476085793207003200010008"
    "2143420020384526045290200000103000008"
    "8365945180556584277755316001000000008"
    "6262843670664466367962315202110001009"
    "7254942780354274076652336212010020009"
    "5667755060097837078803050000010000005"
    "9353932180428254225410040003445040308"
    "8345732690144784386420200001200000009"
    "6274763270648327256933073015522740519"
    "6565645250166759258844512301102000009"
    "8223900160035284034210005400371000008"
    "6666662000000000000000030097877777787"
    "6666661010000000000100000078887777778"
    "6666662030011033002201120088777777778"
    "6666660000010000000000000077877777779"
    "6666661022040300001100110078888877778"
    "6666660000000000000000010097777787775"
    "6666662010010011001104000077779777777"
    "7776770000000000000000000077778778875"
    "6776760000000101003000020097777787776"
    "7677761000000000002004000087777777788"
    "7687666572466968267765541135435433336"
)


_PIECE = 128


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches from the left: ``start`` and ``end`` in code points, and the ``value`` of ``group``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    rows = F.arrays_zip(F.split(text, pattern, -1).alias("before"), whole.alias("whole"), value.alias("value"))
    start = lambda done, x: done["at"] + F.length(x["before"])
    spans = lambda rows: F.aggregate(
        rows, F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans")),
        lambda done, x: F.struct(
            (start(done, x) + F.length(x["whole"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                start(done, x).alias("start"), (start(done, x) + F.length(x["whole"])).alias("end"),
                x["value"].alias("value")))).alias("spans")))
    # Appending copies what is there, so matches are placed in pieces first and the pieces in the text.
    pieces = lambda rows: F.transform(F.sequence(F.lit(0), F.floor(F.size(rows) / _PIECE).cast("int")),
                                      lambda k: spans(F.slice(rows, k * _PIECE + 1, F.lit(_PIECE))))
    offsets = lambda done: F.aggregate(
        done, F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")),
        lambda s, x: F.struct((s["at"] + x["at"]).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")))["all"]
    placed = lambda done: F.flatten(F.zip_with(done, offsets(done), lambda x, at: F.transform(x["spans"], lambda m: F.struct(
        (m["start"] + at).alias("start"), (m["end"] + at).alias("end"), m["value"].alias("value")))))
    found = F.filter(rows, lambda x: x["whole"].isNotNull())
    return let(found, lambda rows: F.when(F.size(rows) <= _PIECE, spans(rows)["spans"]).otherwise(let(pieces(rows), placed)))


def _lower_tail(z: Column) -> Column:
    """The normal distribution's share below ``z``, close enough for a threshold."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), -(1.5976 * z + 0.07056 * z * z * z))))


def pair_frequency(token: Column) -> Column:
    """The mean of :data:`PAIRS` over a token's neighbouring symbols, whatever their case."""
    table = F.split(F.lit(",".join("".join(PAIRS))), ",").cast("array<int>")
    places = F.transform(F.filter(F.split(F.translate(F.lower(token), "+/_", "---"), ""), lambda c: c != ""),
                         lambda c: F.instr(F.lit(SYMBOLS), c) - 1)
    return let(places, lambda p: F.aggregate(
        F.zip_with(F.slice(p, F.lit(1), F.size(p) - 1), F.slice(p, F.lit(2), F.size(p) - 1),
                   lambda a, b: F.element_at(table, a * len(SYMBOLS) + b + 1)),
        F.lit(0), lambda s, v: s + v) / (F.size(p) - 1))


def looks_random(token: Column, alphabet: str) -> Column:
    """Whether a token passes the three tests, each of which one random token in about a thousand fails."""
    n, k = F.length(token).cast("double"), len(alphabet)
    counts = F.transform(F.array(*map(F.lit, alphabet)), lambda c: n - F.length(F.replace(token, c, F.lit(""))))
    squares = F.aggregate(counts, F.lit(0.0), lambda s, c: s + c.cast("double") * c)
    uneven = (squares * k / n - n - (k - 1)) / (2 * (k - 1)) ** 0.5

    low = k // 2
    halves = F.translate(token, alphabet, "0" * low + "1" * (k - low))
    ones = F.length(F.replace(halves, F.lit("0"), F.lit(""))).cast("double")
    turns = sum((n - F.length(F.replace(halves, F.lit(x), F.lit("")))) / 2 for x in ("01", "10"))
    both = 2 * ones * (n - ones)
    runs = (turns - both / n) / F.sqrt(F.greatest(F.lit(0.01), both * (both - n) / (n * n * (n - 1.0))))

    symbols = F.transform(F.filter(F.split(token, ""), lambda c: c != ""),
                          lambda c: F.instr(F.lit(alphabet), c).cast("double") - (k + 1) / 2)
    products = F.zip_with(F.slice(symbols, F.lit(1), F.size(symbols) - 1), F.slice(symbols, F.lit(2), F.size(symbols) - 1), lambda a, b: a * b)
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    serial = total(products) / F.greatest(F.lit(1e-9), total(F.transform(symbols, lambda v: v * v))) * F.sqrt(n)
    return (uneven <= 4) & (F.abs(runs) <= 3.3) & (F.abs(serial) <= 3.3)


def ordinary_chance(token: Column) -> Column:
    """The chance that an ordinary token looks as random as ``token``; 1 if it fails a test of randomness."""
    chance = F.lit(1.0)
    for pattern, alphabet, ordinary in reversed(ENCODINGS):
        if isinstance(ordinary, tuple):
            ordinary = _lower_tail((pair_frequency(token) - ordinary[0]) / ordinary[1])
        chance = F.when(token.rlike(pattern), F.when(looks_random(token, alphabet), ordinary).otherwise(1.0)).otherwise(chance)
    return chance


def random_tokens(tokens: Column, false_share: float = 0.01) -> Column:
    """Those of one text's long tokens that look random, with at most ``false_share`` false ones expected.

    Chances are divided by the token's length over the mean length, sorted,
    and compared with rising limits (Benjamini and Hochberg's rule).
    """
    length = lambda t: t["end"] - t["start"]

    def judge(tokens: Column, mean: Column) -> Column:
        ranked = F.array_sort(F.transform(tokens, lambda t: F.struct(
            (ordinary_chance(t["value"]) * mean / length(t)).alias("chance"), t.alias("token"))))
        return let(ranked, lambda r: F.transform(F.slice(r, F.lit(1), 1 + F.coalesce(F.array_max(F.transform(
            r, lambda t, i: F.when(t["chance"] <= false_share * (i + 1) / F.size(r), i).otherwise(-1))), F.lit(-1))), lambda t: t["token"]))

    mean = lambda t: F.aggregate(t, F.lit(0.0), lambda s, x: s + length(x)) / F.greatest(F.lit(1), F.size(t))
    return let(tokens, lambda t: let(mean(t), lambda m: judge(t, m)))


def find_secrets(text: Column, false_share: float = 0.01) -> Column:
    """Secrets in each whole text, by start and then in the order of :data:`KINDS`.

    An array of ``start``, ``end`` (code points, end exclusive), ``rank`` of
    the kind, ``kind`` and ``value``. Kinds: ``assign`` (the name with a value
    of at least 8 characters), ``access`` (keys of 16 or more characters),
    ``hex`` (32 or more digits) and ``random`` (tokens of 20 or more
    characters that pass the tests and touch none of the others). Null and
    empty texts have none. Equal texts give equal results.
    """
    none = F.array().cast(_SPAN)
    text = F.coalesce(text.cast("string"), F.lit(""))
    small = F.lower(text)
    named = small.contains("passw") | small.contains("secret") | small.contains("token") | small.contains("api")
    long = text.rlike("[A-Za-z0-9+/_-]{20}")
    found = (
        F.when(named, F.filter(matches(text, ASSIGNMENT, 2), lambda m: F.length(m["value"]) >= 8)).otherwise(none),
        F.when(text.contains("AKIA"), matches(text, ACCESS_KEY)).otherwise(none),
        F.when(long, matches(text, HEXADECIMAL)).otherwise(none),
    )
    ranked = lambda spans, k: F.transform(spans, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lit(k).alias("rank"), F.lit(KINDS[k]).alias("kind"), m["value"].alias("value")))
    tokens = F.when(long, matches(text, TOKEN)).otherwise(none)
    touches = lambda known, t: F.exists(known, lambda m: (m["start"] < t["end"]) & (t["start"] < m["end"]))
    return let(F.concat(*[ranked(spans, k) for k, spans in enumerate(found)]), lambda known: F.array_sort(F.concat(
        known, ranked(F.filter(random_tokens(tokens, false_share), lambda t: ~touches(known, t)), 3))))


def redact(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every span of :func:`find_secrets` replaced by ``mask``; overlapping spans by a single one."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    cut = F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")),
        lambda s, m: F.struct(
            F.greatest(s["at"], m["end"]).alias("at"),
            F.when(m["start"] < s["at"], s["done"]).otherwise(
                F.concat(s["done"], F.substring(text, s["at"] + 1, m["start"] - s["at"]), F.lit(mask))).alias("done")))
    return F.concat(cut["done"], F.substring(text, cut["at"] + 1, F.length(text)))
