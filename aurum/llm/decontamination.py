"""Find benchmark questions in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units of measure are replaced by
typed placeholders. Windows of template words are hash-joined between the
benchmark and the documents. Where enough of an item's windows occur in a
document, the placeholders are compared: one name or unit in the item must stand
for one in the document throughout. Numbers are filled in place by place, since
two that are equal in the item may differ in the copy.

Building every window of every document would cost far more than reading it.
Each benchmark window therefore names its longest plain word, its anchor. A
copy that holds a given share of an item's windows misses only the rest, so it
holds at least one of any set that is larger than the rest. For each item such
a set is probed, the windows with the longest anchors: windows are built only
around these words. Documents in which a probed window occurs are candidates.
In them all windows are built, and all windows of the item count. All steps
are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aurum.llm.shared import stored

# Units of measure that become a placeholder when they follow a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces "
    "pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week "
    "weeks month months year years percent dollar dollars euro euros cent cents degree degrees mph kmh"
).split()
# Words that are no names, wherever they have a capital.
NO_NAMES = (
    "a an the this that these those i you he she it we they me him her us them my your his its our their who whom whose "
    "what which when where why how is are was were am be been do does did has have had can could would should shall must "
    "if then than and or but nor so because since while until although though whether as at by for from in into of off on "
    "onto out over to under up with without within about above after again against all also any before below between both "
    "during each either every few first finally here last later many more most much neither next no not now one only other "
    "some such suppose there therefore three through thus too two very yes yet"
).split()
PUNCTUATION = ".,;:!?\"'()[]{}|*_`$。、,;:!?()「」『』《》"
# Scripts written without spaces, whose characters are taken as words: those of syllables or whole words, and of letters.
SYLLABLES = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
LETTERS = r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
BROADCAST_ROWS = 500_000  # benchmark words or windows that may be sent to every task
WORD = 4  # weight of a word; a character of a script without spaces weighs less
PART_WORDS = 10  # plain words that must agree where only part of an item is found
RENAMED_WORDS = 6  # plain words that must agree where a whole item is found with other values
STRETCH = 64  # places of a candidate document whose windows are built together


def _bare(word: Column) -> Column:
    """The word without the punctuation around it. Leading marks are those that sort before digits."""
    marks = F.lit(PUNCTUATION)
    return F.lower(F.when(word < "0", F.btrim(word, marks)).otherwise(F.rtrim(word, marks)))


def _capital(raw: Column, bare: Column) -> Column:
    return F.left(F.btrim(raw, F.lit(PUNCTUATION)), F.lit(1)) != F.left(bare, F.lit(1))


def _ends(word: Column) -> Column:
    """Whether a sentence ends with the word."""
    return F.right(word, F.lit(1)).isin(*".!?:。!?:")


def sentence_openers(benchmark: DataFrame) -> list[str]:
    """Words that start sentences of ``benchmark(text)`` and are no names.

    Elsewhere they are written small more often than with a capital.
    """
    words = benchmark.where("text is not null").select(_words(F.trim("text")).alias("words"))
    words = words.select("words", F.posexplode("words").alias("i", "raw"))
    before = F.when(F.col("i") > 0, F.get("words", F.col("i") - 1)).otherwise(".")
    bare = _bare(F.col("raw"))
    words = words.select(bare.alias("word"), _capital(F.col("raw"), bare).alias("capital"), _ends(before).alias("starts"))
    uses = words.groupBy("word").agg(
        F.count_if(F.col("capital") & F.col("starts")).alias("opens"),
        F.count_if(F.col("capital") & ~F.col("starts")).alias("named"),
        F.count_if(~F.col("capital")).alias("small"),
    )
    return sorted(row.word for row in uses.where("opens > 0 and small > named").select("word").collect())


def template(words: Column, openers: list[str]) -> Column:
    """Template of an array of words: structs of ``word`` and the ``value`` a placeholder stands for.

    A number is a word that starts with a digit, a unit is a word of ``UNITS``
    after a number, and a name is a capitalised word. Words of ``NO_NAMES``
    are never names, and those of ``openers`` are none where they start a
    sentence. Both lists hold for benchmark and documents alike.
    """

    def is_number(bare: Column) -> Column:
        return (bare >= "0") & (bare < ":")

    def one(raw: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(words, i - 1)).otherwise(".")
        bare = _bare(raw)
        common = bare.isin(NO_NAMES) | (_ends(before) & bare.isin(openers))
        kind = (
            F.when(is_number(bare), "#number")
            .when(bare.isin(UNITS) & is_number(_bare(before)), "#unit")
            .when(_capital(raw, bare) & ~common, "#name")
        )
        return F.struct(F.coalesce(kind, bare).alias("word"), F.when(kind.isNotNull(), bare).alias("value"))

    return F.transform(words, one)


def _once(value: Column) -> Column:
    """``value`` behind a generator, so that later steps read it instead of repeating its expression."""
    return F.explode(F.array(value))


def _words(text: Column) -> Column:
    """Words between white space, and single characters of scripts without spaces."""
    single = f"[{SYLLABLES}{LETTERS}]"
    apart = rf"\s+|(?<=\S)(?={single})|(?<={single})(?=[\p{{L}}\p{{N}}])"
    return _once(F.when(text.rlike(single), F.split(text, apart)).otherwise(F.split(text, r"\s+")))


def _maybe_broadcast(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _windows(near: DataFrame, sizes: list[int | Column], size: int, openers: list[str], *keep: str) -> DataFrame:
    """Every full window of ``near(words, skip, first)`` with its hash, start and placeholder values.

    ``skip`` leading words only give context; ``first`` is the place of the word after them.
    Windows have the lengths in ``sizes``. Those shorter than ``size`` have no placeholders.
    """
    length = F.size("words") - F.col("skip")

    def starts(n: int | Column) -> Column:
        n = F.lit(n) if isinstance(n, int) else n
        every = F.sequence(F.lit(0), F.greatest(length - n, F.lit(0)))
        return F.when(length >= n, F.transform(every, lambda at: F.struct(at.alias("at"), n.alias("n"))))

    own = near.withColumn("template", _once(template(F.col("words"), openers)))
    for_each = F.flatten(F.array_compact(F.array(*map(starts, sizes))))
    own = own.withColumn("part", F.explode(for_each))
    window = F.slice("template", F.col("skip") + F.col("part.at") + 1, F.col("part.n"))
    if any(isinstance(n, Column) or n < size for n in sizes):
        none = F.lit(None).cast("string").alias("value")
        exact = F.transform(window, lambda w: F.struct(F.coalesce(w["value"], w["word"]).alias("word"), none))
        window = F.when(F.col("part.n") < size, exact).otherwise(window)
    own = own.withColumn("window", window)
    return own.select(
        *keep,
        (F.col("first") + F.col("part.at")).alias("start"),
        F.xxhash64("window.word").alias("hash"),
        F.col("window"),
    )


def _plain(window: Column) -> Column:
    """The words of a window that are no placeholders."""
    return F.filter(window, lambda w: w["value"].isNull() & (w["word"] != ""))


def _weight(word: Column) -> Column:
    """What a template word counts when plain words are counted."""
    return (
        F.when(word["value"].isNotNull() | (word["word"] == ""), 0)
        .when(word["word"].rlike(f"^[{SYLLABLES}]"), WORD // 2)
        .when(word["word"].rlike(f"^[{LETTERS}]"), WORD // 4)
        .otherwise(WORD)
    )


def benchmark_windows(benchmark: DataFrame, size: int, min_share: float, openers: list[str]) -> DataFrame:
    """All windows of ``benchmark(item_id, text)``: start, hash, values, anchor word and windows of the item.

    ``plain`` lists the places of the window's plain words in the item. An item
    of fewer than ``size`` words is one window, with its values as plain words.

    ``probed`` marks the windows of which every copy with ``min_share`` of the
    windows holds one. They are those with the longest anchors, because short
    words are common. A window without plain words has its longest value as
    anchor and comes last.
    """
    words = benchmark.where("text is not null").distinct().select(
        "item_id", F.xxhash64("item_id", "text").alias("item_key"), _words(F.trim("text")).alias("words")
    )
    words = words.withColumns({"skip": F.lit(0), "first": F.lit(0)})

    def longest(values: Column) -> Column:
        return F.array_max(F.transform(values, lambda v: F.struct(F.length(v).alias("n"), v.alias("word"))))

    found = _windows(words, [F.least(F.size("words"), F.lit(size))], size, openers, "item_id", "item_key")
    plain, values = longest(_plain(F.col("window"))["word"]), longest(F.col("window.value"))
    found = found.withColumns({"anchor": F.coalesce(plain["word"], values["word"]), "n": F.coalesce(plain["n"], F.lit(0))})
    found = found.where("anchor <> ''")
    item = Window.partitionBy("item_key")
    rank = F.row_number().over(item.orderBy(F.desc("n"), "start"))
    found = found.withColumns({"windows": F.count("*").over(item), "rank": rank})
    needed = F.ceil(F.col("windows") * min_share - 1e-9)
    own = F.transform("window", lambda w, i: F.struct((F.col("start") + i).alias("at"), _weight(w).alias("weight")))
    found = found.withColumn("plain", F.filter(own, lambda w: w["weight"] > 0))
    return found.withColumn("probed", F.col("rank") <= F.col("windows") - needed + 1).drop("n", "rank")


def _candidates(words: DataFrame, items: DataFrame, sizes: list[int], size: int, openers: list[str]) -> DataFrame:
    """Pairs ``(doc_key, item_key)`` of documents and items that share a probed window."""
    probed = items.where("probed")
    anchors = _maybe_broadcast(probed.select(F.xxhash64("anchor").alias("probe")).distinct())
    shortest = probed.agg(F.coalesce(F.min(F.length("anchor")), F.lit(1))).first()[0]
    places = words.select("*", F.posexplode("words").alias("place", "raw")).where(F.length("raw") >= shortest)
    places = places.withColumn("probe", F.xxhash64(_bare(F.col("raw")))).join(anchors, "probe")
    begin = F.greatest(F.col("place") - size, F.lit(0))
    near = places.select(
        "doc_key",
        _once(F.slice("words", begin + 1, F.col("place") + size - begin)).alias("words"),
        F.when(F.col("place") >= size, 1).otherwise(0).alias("skip"),
        F.greatest(F.col("place") - size + 1, F.lit(0)).alias("first"),
    )
    found = _windows(near, sizes, size, openers, "doc_key").select("doc_key", "hash")
    return found.join(_maybe_broadcast(probed.select("hash", "item_key")), "hash").select("doc_key", "item_key").distinct()


def _all_windows(words: DataFrame, sizes: list[int], size: int, openers: list[str]) -> DataFrame:
    """Every window of whole documents, built a stretch at a time."""

    def stretch(at: Column) -> Column:
        skip = F.when(at > 0, 1).otherwise(0)
        part = F.slice("words", at - skip + 1, F.lit(STRETCH + size - 1) + skip)
        return F.struct(part.alias("words"), skip.alias("skip"), at.alias("first"))

    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(STRETCH))
    parts = words.select("doc_id", "doc_key", F.explode(F.transform(starts, stretch)).alias("part"))
    return _windows(parts.select("doc_id", "doc_key", "part.*"), sizes, size, openers, "doc_id", "doc_key")


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 5, min_share: float = 0.5) -> DataFrame:
    """Benchmark items found in documents: ``(doc_id, item_id, share, first_word, reworded)``.

    ``docs(doc_id, text)`` and ``benchmark(item_id, text)`` give one row for
    each pair in which at least ``min_share`` of the item's windows of
    ``size`` words occur and the placeholders agree. ``first_word`` is the
    place of the first match, and ``reworded`` tells whether values differ.

    A statement shares many words with a short question that it answers. A
    part of an item therefore counts only if at least ``PART_WORDS`` plain
    words agree in one passage. Shorter matches must be whole items, with the
    same values if fewer than ``RENAMED_WORDS`` plain words agree.

    Clean documents give no row. NULL texts hold nothing. Items of fewer than
    ``size`` words are found where all their words occur, numbers and names
    included. Rows that repeat a document or an item give one row.
    """
    openers = sentence_openers(benchmark)
    items = stored(benchmark_windows(benchmark.select("item_id", "text"), size, min_share, openers))
    short = items.select(F.size("window").alias("n")).where(F.col("n") < size).distinct().collect()
    sizes = [size, *sorted(row.n for row in short)]
    keyed = docs.where("text is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("doc_key"), "text")
    candidates = stored(_candidates(keyed.select("doc_key", _words(F.col("text")).alias("words")), items, sizes, size, openers))

    suspects = keyed.join(candidates.select("doc_key").distinct(), "doc_key", "left_semi")
    found = _all_windows(suspects.select("doc_id", "doc_key", _words(F.col("text")).alias("words")), sizes, size, openers)
    found = found.withColumnsRenamed({"window": "own", "start": "place"})
    values = F.filter(
        F.zip_with(
            "window",
            "own",
            lambda a, b: F.struct(a["value"].alias("item"), b["value"].alias("doc"), (a["word"] != "#number").alias("bound")),
        ),
        lambda pair: pair["item"].isNotNull(),
    )
    hits = found.join(_maybe_broadcast(items.drop("anchor", "probed")), "hash")
    hits = hits.join(candidates, ["doc_key", "item_key"], "left_semi").select(
        "doc_id", "doc_key", "item_id", "item_key", "windows", "start", "plain", "place", values.alias("values")
    )

    # Matches in line with each other share the distance between item and document place.
    lines = hits.groupBy("doc_key", "item_key", (F.col("place") - F.col("start")).alias("line")).agg(
        F.first("doc_id").alias("doc_id"),
        F.first("item_id").alias("item_id"),
        F.first("windows").alias("windows"),
        F.collect_set("start").alias("starts"),
        F.min("place").alias("first_word"),
        F.array_distinct(F.flatten(F.collect_set("values"))).alias("values"),
        F.array_distinct(F.flatten(F.collect_set("plain"))).alias("plain"),
    )
    pairs = lines.groupBy("doc_key", "item_key").agg(
        F.first("doc_id").alias("doc_id"),
        F.first("item_id").alias("item_id"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("starts")))) / F.first("windows")).alias("share"),
        F.max_by(F.struct("line", "first_word", "values", "starts"), F.size("starts")).alias("best"),
        F.collect_list(F.struct("line", "plain")).alias("lines"),
        F.first("windows").alias("windows"),
    )
    bound = F.filter("best.values", lambda pair: pair["bound"])
    agree = F.size(bound) == F.size(F.array_distinct(bound["item"]))
    reworded = F.exists("best.values", lambda pair: pair["item"] != pair["doc"])
    # A few words put in or left out continue the copy on a line close by.
    close = F.filter("lines", lambda other: F.abs(other["line"] - F.col("best.line")) <= size)
    plain = F.aggregate(F.array_distinct(F.flatten(close["plain"])), F.lit(0), lambda n, word: n + word["weight"])
    whole = (F.size("best.starts") == F.col("windows")) & ((plain >= RENAMED_WORDS * WORD) | ~reworded)
    return pairs.where((F.col("share") >= min_share) & agree & ((plain >= PART_WORDS * WORD) | whole)).select(
        "doc_id", "item_id", "share", F.col("best.first_word").cast("long").alias("first_word"), reworded.alias("reworded")
    )
