"""Find license wordings in documents by diagonal voting. Built-in functions only.

Every run of a few words in a document is hashed and joined to the places where a template has the
same hash. A hit votes for its diagonal: its place in the document less that in the template. A
copy puts all its votes on one diagonal, and inserted or missing words move the rest to a
neighbouring one. Neighbouring diagonals are merged, and the span of each merged band is verified
on the words themselves. Only hits are shuffled, never texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import bind, split_words
from tallyhouse.llm.identity import IDENTITY_COLUMNS, identity_columns, join_by_document
from tallyhouse.operators.joins import balanced_join
from tallyhouse.runtime.scratch import stage

NGRAM_WORDS = 3
MAX_DRIFT = 8
# What a hit knows about its template. The first identifies it.
TEMPLATE_COLUMNS = ("template", "label", "template_words", "words_needed")


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    gram_words: int = NGRAM_WORDS,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Each document's ``doc_id``, ``n_words`` and ``matches``, in the order of their first words.

    ``templates`` has a unique name ``template``, a ``label``, a ``text``, and the share
    ``min_coverage`` of its words that must be found in order. With a share of 1 they must stand
    consecutively; otherwise up to ``max_drift`` words at a time may be inserted or missing.

    A match has ``first_word`` and ``last_word``, from 0, ``template``, ``label`` and ``coverage``.
    Matches may overlap. A template without words matches nothing.
    """
    if gram_words < 1:
        raise ValueError(f"A gram needs at least one word, not {gram_words}.")
    known = stage(_template_ngrams(templates, gram_words), sizes=F.collect_set("size"))
    identified = documents.select(*identity_columns(), "text")
    sizes = F.lit(sorted(known.metrics["sizes"]) or [gram_words])
    grams = (
        identified.select(
            *IDENTITY_COLUMNS,
            _sliding_word_windows(gram_words).alias("position", "next_words"),
        )
        .withColumn("size", F.explode(sizes))
        .select(
            *IDENTITY_COLUMNS,
            "position",
            "next_words",
            _ngram_hash(gram_words).alias("hash"),
        )
    )
    hits = balanced_join(grams, known, on="hash", how="inner")
    spans = _verify_spans(
        _merge_diagonals_into_bands(
            _collect_diagonal_votes(hits, gram_words), max_drift
        )
    )
    match = F.struct("first_word", "last_word", "template", "label", "coverage")
    found = spans.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    lengths = identified.select(
        *IDENTITY_COLUMNS, F.array_size(split_words()).cast("long").alias("n_words")
    )
    return join_by_document(lengths, found, how="left").select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def _sliding_word_windows(gram_words: int) -> Column:
    """Generate each word's position with a struct of it and its successors, null past the end."""

    def side_by_side(words: Column) -> Column:
        shifted = (
            F.slice(words, skip + 1, F.array_size(words)) for skip in range(gram_words)
        )
        return F.arrays_zip(*shifted)

    return F.posexplode(bind(split_words(), side_by_side))


def _ngram_columns(gram_words: int) -> list[Column]:
    """The first ``size`` of the ``next_words``, and nulls for the rest."""
    return [
        F.when(F.col("size") > n, F.col("next_words")[str(n)])
        for n in range(gram_words)
    ]


def _ngram_hash(gram_words: int) -> Column:
    return F.xxhash64("size", *_ngram_columns(gram_words))


def _template_ngrams(templates: DataFrame, gram_words: int) -> DataFrame:
    """Each gram of each template with its ``offset``. A shorter template is one smaller gram."""
    length = F.array_size(split_words())
    needed = F.ceil(length * F.col("min_coverage").cast("decimal(7, 6)"))
    return (
        templates.withColumns(
            {
                "template_words": length,
                "words_needed": needed,
                "size": F.least(length, F.lit(gram_words)),
            }
        )
        .select(
            *TEMPLATE_COLUMNS,
            "size",
            _sliding_word_windows(gram_words).alias("offset", "next_words"),
        )
        .filter("offset + size <= template_words")
        .withColumns(
            {
                "hash": _ngram_hash(gram_words),
                "gram": F.concat_ws(" ", *_ngram_columns(gram_words)),
            }
        )
        .drop("next_words")
    )


def _collect_diagonal_votes(hits: DataFrame, gram_words: int) -> DataFrame:
    """The ``votes`` of each diagonal, which the template bounds however often rows repeat."""
    words_agree = F.concat_ws(" ", *_ngram_columns(gram_words)) == F.col("gram")
    vote = F.struct("position", "offset", "size", words_agree.alias("words_agree"))
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    return hits.groupBy(*IDENTITY_COLUMNS, *TEMPLATE_COLUMNS, diagonal).agg(
        F.collect_set(vote).alias("votes")
    )


def _merge_diagonals_into_bands(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Pool the votes of neighbouring diagonals, unless the template must stand word for word.

    A place in the template that several of them claim goes to the one with the most votes. So a
    stray hit beside a copy cannot lead it astray, and the template bounds the size of a band.
    """
    in_order = Window.partitionBy(*IDENTITY_COLUMNS, "template").orderBy("diagonal")
    drift = F.when(
        F.col("words_needed") < F.col("template_words"), max_drift
    ).otherwise(0)
    distance = F.col("diagonal") - F.lag("diagonal").over(in_order)
    strength = F.struct("support", -F.col("diagonal"))
    return (
        diagonals.withColumn("is_apart", distance > drift)
        .withColumn("band", F.count_if("is_apart").over(in_order))
        .withColumn("support", F.array_size("votes"))
        .withColumn("vote", F.explode("votes"))
        .groupBy(*IDENTITY_COLUMNS, *TEMPLATE_COLUMNS, "band", "vote.offset")
        .agg(F.max_by("vote", strength).alias("vote"))
        .groupBy(*IDENTITY_COLUMNS, *TEMPLATE_COLUMNS, "band")
        .agg(F.sort_array(F.collect_list("vote")).alias("votes"))
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Align each band's words with its template, and keep the spans that cover enough of it.

    A vote counts only if its words, not just their hash, are the template's, and only for the
    words by which it moves on in both the document and the template.
    """

    def alignment(*values: Column) -> Column:
        names = ("covered", "first_word", "next_position", "next_offset")
        return F.struct(
            *(value.cast("int").alias(name) for value, name in zip(values, names))
        )

    def extend(so_far: Column, vote: Column) -> Column:
        position = vote["position"] + vote["size"]
        offset = vote["offset"] + vote["size"]
        gain = F.least(
            vote["size"],
            position - so_far["next_position"],
            offset - so_far["next_offset"],
        )
        first_word = F.coalesce(so_far["first_word"], vote["position"])
        longer = alignment(so_far["covered"] + gain, first_word, position, offset)
        return F.when(vote["words_agree"] & (gain > 0), longer).otherwise(so_far)

    aligned = F.aggregate("votes", alignment(*map(F.lit, (0, None, 0, 0))), extend)
    return (
        bands.select(*IDENTITY_COLUMNS, *TEMPLATE_COLUMNS, F.inline(F.array(aligned)))
        .filter("covered >= greatest(words_needed, 1)")
        .withColumn("last_word", F.col("next_position") - 1)
        .withColumn("coverage", F.col("covered") / F.col("template_words"))
    )
