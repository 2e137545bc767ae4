"""Removing lines that repeat, exactly or nearly, anywhere in a table of documents.

Lines are compared in lower case with other characters than letters and digits read as spaces.
Equal lines fall together by hash. Nearly equal ones are those with an edit similarity of 0.8. Lines
are compared if they share two of their six longest words in about the same places: long words are
rare, so unrelated lines seldom do, while four changed words in a line of six or more distinct ones
always leave two in common. Lines with more changes can be missed, such as those with a slip in every
word. Lines over 300 characters are also taken as nearly equal if at most a fifth of their words
differ. Of each connected group of lines the first occurrence stays, by document id and place.

All steps are DataFrame operations. Lines of fewer than five words always stay. A null text stays
null. Rows with the same id and text count as one document. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.sizing import broadcast_if_small
from courtside.llm.links import similar_groups
from courtside.llm.storage import stored, temporary_tables

MIN_WORDS = 5
#: Lines are compared if they share SHARED of their WORDS longest words.
WORDS = 6
SHARED = 2
#: A word is kept as its place in the line and so many bits of its hash.
HASH_BITS = 40
HASH = (1 << HASH_BITS) - 1
#: Texts of more characters than this are first compared word by word.
LONG = 300


def normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def row_key(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def ranked(words: str) -> Column:
    """One number for each of the words, by which longer words come first and equally long ones by hash."""
    return F.expr(f"transform({words}, w -> shiftleft(-cast(least(length(w), 127) as bigint), 56) + (xxhash64(w) & 72057594037927935L))")


def longest_words(text: str, ranks: str) -> Column:
    """The WORDS first of a text's distinct words in their order there, each as its place and its hash."""
    place = f"length(substring_index({text}, ' ', cast(array_position({ranks}, r) as int) - 1))"
    longest = f"slice(sort_array(array_distinct({ranks})), 1, {WORDS})"
    return F.expr(f"sort_array(transform({longest}, r -> shiftleft(cast({place} as bigint), {HASH_BITS}) + (r & {HASH}L)))")


def shared_keys(words: Column) -> Column:
    """A key for every SHARED of the words, in their order, with the places of the first and the last.

    A line with fewer words has one key.
    """
    def key(*chosen: Column) -> Column:
        places = (F.shiftright(w, HASH_BITS).cast("int") for w in (chosen[0], chosen[-1]))
        return F.struct(F.xxhash64(*(w.bitwiseAND(F.lit(HASH)) for w in chosen)).alias("key"), *(p.alias(n) for p, n in zip(places, ("first", "last"), strict=True)))

    keys = F.array(*(F.when(F.size(words) > c[-1], key(*(F.get(words, F.lit(i)) for i in c))) for c in combinations(range(WORDS), SHARED)))
    return F.when(F.size(words) < SHARED, F.array(key(F.get(words, F.lit(0))))).otherwise(F.array_compact(keys))


def in_place() -> Column:
    """Whether the shared words of two lines, `one` and `other`, allow for an edit distance of a fifth.

    What stands before, between and after these words differs in length by no more than the edits there.
    """
    before, between, after = "{0}.first", "({0}.last - {0}.first)", "({0}.size - {0}.last)"
    edits = " + ".join(f"abs({part.format('one')} - {part.format('other')})" for part in (before, between, after))
    return F.expr(f"5 * ({edits}) <= greatest(one.size, other.size)")


def word_letters(text: str) -> Column:
    """A text with one letter for each word, so that an edit distance counts words."""
    letters = f"array_join(transform(split({text}, ' '), w -> hex(4096 + pmod(xxhash64(w), 50000))), '')"
    return F.expr(f"decode(unhex({letters}), 'UTF-16BE')")


def edit_similar(a: str, b: str, words_a: str, words_b: str) -> Column:
    """Whether the edit distance is at most a fifth of the longer text.

    The work grows with the square of the length, so long texts are first compared word by word. They
    are similar if a fifth of the words differ at most, and unlike if more than four fifths do. Only
    those in between, such as misspelt ones, are compared by letters.
    """
    longer, words = (f"greatest(length({x}), length({y}))" for x, y in ((a, b), (words_a, words_b)))

    def within(a: str, b: str, most: str) -> str:
        return f"levenshtein({a}, {b}, cast({most} as int)) >= 0"

    # Most similar lines differ in little, which takes a fraction of the time to see.
    letters = f"({within(a, b, f'{longer} div 25')} or {within(a, b, f'{longer} div 5')})"
    by_words = f"{within(words_a, words_b, f'{words} div 5')} or ({within(words_a, words_b, f'4 * {words} div 5')} and {letters})"
    return F.expr(f"if({longer} > {LONG}, {by_words}, {letters})")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """row and places (an array) of the lines that repeat an earlier one."""
    lines = docs.select(row_key(docs).alias("row"), "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "text"))
    lines = lines.withColumn("text", normal("text")).withColumn("ranks", ranked("split(text, ' ')"))
    size = {"line": F.xxhash64("text"), "size": F.length("text"), "n_words": F.size("ranks"), "words": longest_words("text", "ranks")}
    # Filtered after writing, as a filter before it would make Spark normalise each line twice.
    marked = stored(lines.select("row", "doc_id", "place", *(c.alias(name) for name, c in size.items())), "lines").filter(F.col("n_words") >= MIN_WORDS)

    at = F.struct("doc_id", "row", "place")
    distinct = stored(marked.groupBy("line").agg(F.min(at).alias("at"), F.max("size").alias("size"), F.first("words").alias("words")), "distinct-lines")
    # A word that only one line has can be in no shared key. Most long words are of that kind.
    words = distinct.select("line", "size", F.size("words").alias("n_words"), F.explode("words").alias("placed")).withColumn("word", F.col("placed").bitwiseAND(F.lit(HASH)))
    common = broadcast_if_small(words.groupBy("word").agg(F.count("*").alias("lines")).filter("lines > 1").select("word"))
    shared = words.join(common, "word", "left_semi")
    left = shared.groupBy("line", "size", "n_words").agg(F.sort_array(F.collect_list("placed")).alias("words"))
    left = stored(left.filter(F.size("words") >= F.least("n_words", F.lit(SHARED))), "shared-words")
    keys = left.select(F.explode(shared_keys(F.col("words"))).alias("key"), F.col("line").alias("id"), "size").select("key.*", "id", "size", F.lit(1).alias("need"))
    # Most keys belong to one line only; they are dropped before whole rows are shuffled.
    repeated = broadcast_if_small(keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"))
    blocks = keys.join(repeated, "key", "left_semi")

    def verify(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
        wanted = broadcast_if_small(distinct.join(ids, "line").select("line", "at.row", "at.place"))
        texts = docs.select(row_key(docs).alias("row"), "text").join(wanted, "row").select("line", normal(F.expr("split(text, '\n')[place]")).alias("text")).dropDuplicates(["line"])
        letters = F.when(F.length("text") * 5 > LONG * 4, word_letters("text"))
        texts = stored(texts.withColumn("letters", letters), "texts")
        a, b = (texts.withColumnsRenamed({"line": i, "text": f"text_{i}", "letters": f"letters_{i}"}) for i in ("a", "b"))
        return pairs.join(a, "a").join(b, "b").filter(edit_similar("text_a", "text_b", "letters_a", "letters_b")).select("a", "b")

    groups = similar_groups(blocks, verify, fits=in_place())
    named = marked.join(groups, F.col("line") == F.col("id"), "left").select("row", "place", at.alias("at"), F.coalesce("component", "line").alias("group"))
    firsts = named.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return named.join(firsts, "group").filter("at != first").groupBy("row").agg(F.collect_set("place").alias("places"))


def dedup_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines removed from `text`, and the numbers n_lines and n_removed.

    Columns of these two names are replaced.
    """
    with temporary_tables(docs.sparkSession):
        removed = broadcast_if_small(repeated_lines(docs), 200_000)
    own = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    whole = docs.select(row_key(docs).alias("row"), "text", F.struct(*(F.col(f"`{c}`") for c in own)).alias("document"))
    joined = whole.join(removed, "row", "left")
    kept = F.expr("if(places is null, text, array_join(filter(split(text, '\n'), (line, i) -> not array_contains(places, i)), '\n'))")
    counts = {"n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)), "n_removed": F.coalesce(F.size("places"), F.lit(0))}
    columns = [kept.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in own]
    return joined.select(*columns, *(c.alias(name) for name, c in counts.items()))
