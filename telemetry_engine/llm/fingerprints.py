"""Merkle fingerprints of documents, and how alike two of them are.

A text is a tree: sections at blank lines, paragraphs at line breaks and
phrases within them.  The hash of a node is made from the hashes below it,
so equal roots mean equal texts, and where roots differ the differing
branches lead to the edited phrases.  Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Low bytes of characters, two in nine of all: a phrase ends where two characters
#: in a row have one.  They are spread evenly, so every script has such places,
#: and the rule sees only the text around a place, so an edit moves no other end.
_ENDING = "[" + "".join(f"\\x{b:02x}" for b in range(256) if b * 45 % 256 < 56) + "]"

#: Characters in a phrase at most, for text that has no such places.
_LONGEST = 96

#: A phrase in UTF-16, each byte as one character; surrogate pairs stay whole.
_PHRASE = (
    rf"(?s)(?:..){{1,{_LONGEST}}}?(?<={_ENDING}.{_ENDING})(?![\xdc-\xdf])"
    rf"|(?:..){{1,{_LONGEST}}}(?![\xdc-\xdf])"
)


def _phrases(paragraph: Column) -> Column:
    """The phrases of a paragraph, each byte of their UTF-16 as one character."""
    return F.regexp_extract_all(F.decode(F.encode(paragraph, "UTF-16BE"), "ISO-8859-1"), F.lit(_PHRASE), F.lit(0))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: ``root/section;section;...``.

    A section lists its paragraphs with ``,`` and a paragraph its phrases
    with ``.``; a phrase is its 64-bit hash and its length, 16 and 2 hex digits.
    The root is the SHA-256 of the hashes of all sections.
    """
    phrase = lambda s: F.concat(F.lpad(F.hex(F.xxhash64(s)), 16, "0"), F.lpad(F.hex((F.length(s) / 2).cast("long")), 2, "0"))
    paragraph = lambda p: F.array_join(F.transform(_phrases(p), phrase), ".")
    section = lambda s: F.array_join(F.transform(F.split(s, "\n", -1), paragraph), ",")
    sections = F.transform(F.split(text, "\n\n", -1), section)

    def with_root(tree: Column) -> Column:
        paragraph_hashes = lambda s: F.array_join(F.transform(F.split(s, ",", -1), lambda p: F.sha2(p, 256)), "")
        root = F.sha2(F.array_join(F.transform(tree, lambda s: F.sha2(paragraph_hashes(s), 256)), ""), 256)
        return F.concat(root, F.lit("/"), F.array_join(tree, ";"))

    return F.element_at(F.transform(F.array(sections), with_root), 1)


def likeness(a: Column, b: Column) -> Column:
    """Share of the longer of two fingerprinted texts that lies in common phrases, 0 to 1.

    Phrases weigh their length, and a repeated one counts as often as both texts
    have it; equal fingerprints give 1.
    """
    leaves = lambda f, side: F.transform(
        F.filter(F.split(F.substring_index(f, "/", -1), "[.,;]", -1), lambda e: e != ""), lambda e: F.concat(e, F.lit(side)))
    weight = lambda e: F.conv(F.substring(e, 17, 2), 16, 10).cast("long")
    start = F.struct(F.lit("0" * 18).alias("phrase"), *[F.lit(0).cast("long").alias(n) for n in ("a", "b", "common", "all_a", "all_b")])

    def step(s: Column, e: Column) -> Column:
        """Count a phrase on its side; at the first of a new phrase, settle the one before."""
        phrase, in_a = F.substring(e, 1, 18), F.substring(e, 19, 1) == "a"
        same, length = phrase == s.phrase, weight(e)
        one = lambda mine: F.when(mine, 1).otherwise(0).cast("long")
        return F.struct(
            phrase.alias("phrase"),
            (F.when(same, s.a).otherwise(0) + one(in_a)).alias("a"),
            (F.when(same, s.b).otherwise(0) + one(~in_a)).alias("b"),
            (s.common + F.when(same, 0).otherwise(F.least(s.a, s.b) * weight(s.phrase))).alias("common"),
            (s.all_a + one(in_a) * length).alias("all_a"),
            (s.all_b + one(~in_a) * length).alias("all_b"),
        )

    def share(s: Column) -> Column:
        longer = F.greatest(s.all_a, s.all_b)
        # texts of line breaks alone have no phrases
        return F.when(longer == 0, F.lit(1.0)).otherwise((s.common + F.least(s.a, s.b) * weight(s.phrase)) / longer)

    phrases = F.sort_array(F.concat(leaves(a, "a"), leaves(b, "b")))
    return F.when(F.substring(a, 1, 64) == F.substring(b, 1, 64), F.lit(1.0)).otherwise(F.aggregate(phrases, start, step, share))


def edited_places(pairs: DataFrame, key: str, before: str, after: str) -> DataFrame:
    """``key, section, paragraph, start, length`` of the phrases of one text that another no longer has.

    ``before`` and ``after`` name the columns with the two fingerprints, and
    ``key`` tells the pairs apart.  Only where the roots differ, sections are
    compared by their hashes; only in those without an equal one, paragraphs
    are, and in these the phrases.  ``start`` and ``length`` count UTF-16 units
    of the text, and sections and paragraphs count from 0.  Equal texts give
    no row; neither does a text that was only added to.
    """
    chars = lambda phrases: F.aggregate(
        F.filter(F.split(phrases, "[.]", -1), lambda e: e != ""), F.lit(0).cast("long"),
        lambda total, e: total + F.conv(F.substring(e, 17, 2), 16, 10).cast("long"))
    size = {
        ";": lambda s: F.aggregate(F.split(s, ",", -1), F.lit(-1).cast("long"), lambda total, p: total + chars(p) + 1),
        ",": chars,
        ".": chars,
    }
    tree = lambda name: F.substring_index(name, "/", -1)
    root = lambda name: F.substring_index(name, "/", 1)
    level = pairs.where(root(before) != root(after)).select(
        key, tree(before).alias("mine"), F.array(tree(after)).alias("others"), F.lit(0).cast("long").alias("start"))
    above: list[str] = []
    for mark, gap, name in ((";", 2, "section"), (",", 1, "paragraph"), (".", 0, "phrase")):
        parts = F.split("mine", f"[{mark}]", -1)
        rest = F.array_except(F.flatten(F.transform("others", lambda o: F.split(o, f"[{mark}]", -1))), parts)
        order = Window.partitionBy(key, *above).orderBy(name).rowsBetween(Window.unboundedPreceding, -1)
        # what only the other text has is where its children are looked for
        level = level.select(key, *above, "start", F.flatten(F.transform("others", lambda o: F.split(o, f"[{mark}]", -1))).alias("all"),
                             rest.alias("others"), F.posexplode(parts).alias(name, "mine"))
        level = level.withColumn("length", size[mark](F.col("mine"))).withColumn(
            "start", F.col("start") + F.coalesce(F.sum(F.col("length") + gap).over(order), F.lit(0)))
        level = level.where(~F.array_contains("all", F.col("mine")) & (F.col("mine") != "")).drop("all")
        above.append(name)
    return level.select(key, "section", "paragraph", "start", "length")
