"""Spelling variants: words one edit apart, found on tries that live in distributed tables.

Two words that differ by one letter share their first half or their last
half.  So every word walks two tries, one of the words as written and one of
the words reversed, and enters each at the node of the half that it shares.
A walk is a row (word, position, node, edits).  All walks that have reached
one depth are joined with the trie's edges of that depth: a letter that fits
moves on, and one that doesn't uses up the single edit.  Walks that end on a
word after one edit have found a neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.workspace import Workspace

LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# What an edge does to a walk: the fitting letter; another letter instead; a further letter; a letter left out.
_MOVES = """filter(array(
    if(letter = own, struct(position + 1 as position, edits), null),
    if(letter <> own and position < size, struct(position + 1 as position, 1 as edits), null),
    if(letter <> own, struct(position as position, 1 as edits), null),
    if(letter <> own and letter = substring(text, position + 2, 1), struct(position + 2 as position, 1 as edits), null)
), move -> move is not null)"""


def letter_runs(documents: DataFrame, *, shortest: int = 6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every maximal run of at least ``shortest`` letters of every whole text: columns ``doc_id`` and ``word``.

    Only A-Z are lower-cased.  NULL and empty texts have no runs; other
    columns are ignored.
    """
    runs = F.regexp_extract_all(F.translate(F.col(text_column).cast("string"), UPPER, LOWER), F.lit(f"[{LETTERS}]{{{shortest},}}"), 0)
    return documents.select(F.col(id_column).alias("doc_id"), F.explode(runs).alias("word"))


def spelling_variants(words: DataFrame, *, shortest: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every frequent word with its commoner spelling: columns ``word, form, root, n, n_near, form_n``.

    ``words`` has one row per occurrence in column ``word``; NULLs and words
    of fewer than ``shortest`` letters (at least 4) are left out, and so are
    words with fewer than ``least_count`` occurrences.  ``n_near`` counts the
    words exactly one inserted, deleted or replaced letter away.  ``form`` is
    the most frequent of them (of equals the smallest in code-point order),
    if it is at least ``ratio`` times as frequent as the word, else NULL.
    ``root`` follows the forms to the last one.  An empty table gives none.
    """
    if shortest < 4:
        raise ValueError("words of fewer than 4 letters have no half to share")
    space = Workspace(words.sparkSession, "spelling")
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = space.save(counted.where(F.col("n") >= least_count), "vocabulary")
    pairs = near_words(vocabulary, space)
    near = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    ranked = pairs.join(near, "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.minus_n") >= ratio * F.col("n")
    forms = space.save(
        vocabulary.join(ranked, "word", "left").select(
            "word",
            F.when(leads, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(leads, -F.col("best.minus_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = last_forms(forms.where("form is not null").select("word", "form"), space)
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame, space: Workspace) -> DataFrame:
    """Where the chain of forms from each word ends: columns ``word`` and ``root``.

    Each step doubles the part of the chain that is behind a word, so a chain
    of n forms takes about log(n) steps.  Chains have no loops, since every
    form is more frequent than the last.
    """
    step, roots = 0, space.save(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots-0")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        joined = roots.join(further, "root", "left")
        step += 1
        roots = space.save(joined.select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")), f"roots-{step}")
        space.drop(f"roots-{step - 1}")
    return roots.select("word", "root")


def near_words(vocabulary: DataFrame, space: Workspace) -> DataFrame:
    """All pairs of distinct words one edit apart, each in both directions: columns ``word`` and ``near``."""
    both = vocabulary.select("word", F.posexplode(F.array("word", F.reverse("word"))).alias("side", "text"))
    sides = both.withColumn("size", F.length("text"))
    crowded = space.save(_with_company(sides), "crowded")
    edges = space.save(_edges(crowded).repartition("depth", "node").sortWithinPartitions("depth"), "edges")
    start = F.expr("(size + side) div 2").cast("int")
    starts = crowded.withColumn("depth", start).withColumn("node", _node("depth"))
    entries = sorted(row["depth"] for row in starts.select("depth").distinct().collect())
    walks, steps, depth = None, [], 0
    while entries or walks is not None:
        depth = entries[0] if walks is None else depth + 1
        here = starts.where(F.col("depth") == depth).select(
            "side", "text", "size", F.col("depth").alias("position"), "node", F.lit(0).alias("edits")
        )
        entries = [entry for entry in entries if entry > depth]
        moved = _advance(here if walks is None else here.union(walks), edges.where(F.col("depth") == depth))
        saved = space.save(moved, f"depth-{depth}")
        steps.append(f"depth-{depth}")
        found = saved.where("target is not null").select("side", "text", "target")
        pairs = found if len(steps) == 1 else pairs.union(found)
        walks = saved.where("alive").select("side", "text", "size", "position", "node", "edits")
        if walks.isEmpty():
            walks = None
    if not steps:
        return vocabulary.select("word", F.col("word").alias("near")).limit(0)
    targets = crowded.select("side", F.xxhash64("side", "text").alias("target"), F.col("word").alias("near"))
    word = F.when(F.col("side") == 1, F.reverse("text")).otherwise(F.col("text")).alias("word")
    out = space.save(pairs.join(targets, ["side", "target"]).select(word, "near").distinct(), "near")
    space.drop("crowded", "edges", *steps)
    return out


def _node(depth: str):
    """The trie node of a text's first ``depth`` letters; that of the whole text also names the text."""
    return F.xxhash64("side", F.substring(F.col("text"), F.lit(1), F.col(depth)))


def _with_company(sides: DataFrame) -> DataFrame:
    """The texts that share the half at which a walk can enter with another text of about their length.

    All others have no neighbour on that side, so a long text that stands
    alone costs no trie nodes.
    """
    halves = F.expr("array_distinct(array((size - 1 + side) div 2, (size + side) div 2, (size + 1 + side) div 2))")
    entered = sides.withColumn("entry", F.explode(halves.cast("array<int>"))).withColumn("node", _node("entry"))
    shared = entered.groupBy("node").agg(F.count("*").alias("texts")).where("texts > 1").select("node")
    return entered.join(shared, "node", "left_semi").select("word", "side", "text", "size").distinct()


def _edges(sides: DataFrame) -> DataFrame:
    """The trie's edges below the half of each text, with what lies under each.

    ``texts`` counts the texts below; for a single one, ``only`` names it and
    ``rest`` is the hash of its letters after the edge.  ``ends`` tells
    whether a text ends there.
    """
    depth = F.explode(F.expr("sequence(int((size - 1 + side) div 2), size - 1)")).alias("depth")
    each = sides.select("side", "text", "size", depth).withColumn("next", F.col("depth") + 1)
    each = each.select(
        "depth",
        _node("depth").alias("node"),
        F.expr("substring(text, next, 1)").alias("letter"),
        _node("next").alias("child"),
        F.xxhash64("side", "text").alias("id"),
        F.xxhash64(F.expr("substring(text, next + 1)")).alias("after"),
        (F.col("next") == F.col("size")).alias("end"),
    )
    return each.groupBy("depth", "node", "letter", "child").agg(
        F.count("*").alias("texts"), F.min("id").alias("only"), F.min("after").alias("rest"), F.max("end").alias("ends")
    )


def _advance(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Take every walk over every edge that it can use; ``target`` is the neighbour found, ``alive`` whether to go on.

    Below an edge with a single text, comparing the remaining letters ends
    the walk at once.
    """
    walks = walks.withColumn("own", F.expr("substring(text, position + 1, 1)"))
    moved = (
        walks.join(edges.drop("depth"), "node")
        .where("edits = 0 or letter = own")
        .withColumn("move", F.explode(F.expr(_MOVES)))
        .select("side", "text", "size", "move.position", F.col("child").alias("node"), "move.edits", "texts", "only", "rest", "ends")
    )
    target = F.expr("""case
        when edits = 1 and texts = 1 then if(rest = xxhash64(substring(text, position + 1)), only, null)
        when edits = 1 and position = size and ends then node
        when edits = 0 and position = size - 1 and ends then node
    end""")
    alive = F.expr("texts > 1 and (edits = 0 or position < size)")
    return moved.withColumn("target", target).withColumn("alive", alive).where("alive or target is not null").drop("texts", "only", "rest", "ends")
