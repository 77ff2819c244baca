"""Mine collocations: frequent phrases whose parts rarely occur separately.

A phrase's cohesion is limited by its weakest split point, so its score is the minimum Dice coefficient over
all prefix/suffix splits. The counts come from ``phrase_counts``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.phrase_counts import MemoryLimits, count_phrases
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.ordering import top_n_per_group
from gaugeline.storage import task_count

SCORE_SCALE = 1_000_000

# Fan-in of the tree reduction: the number of top-N lists that each task merges into one.
_LISTS_PER_TASK = 256


def _explode_subphrases(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into its shorter n-grams, each as a ``part`` with its ``start`` and ``length``."""
    return (
        phrases.selectExpr(
            "ids", "n AS n_phrase", "explode(sequence(1, size(ids) - 1)) AS length"
        )
        .selectExpr("*", "explode(sequence(0, size(ids) - length)) AS start")
        .withColumn("part", F.expr("slice(ids, start + 1, length)"))
    )


def find_collocations(
    docs: DataFrame,
    group: str = "''",
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Return every phrase of 2 to ``max_words`` words that occurs at least ``min_count`` times in its ``group``.

    ``group`` is a non-null SQL expression over the columns of ``docs``. ASCII letters are lowercased, words are
    split on spaces and tabs, and phrases never span a line break or any of ``.,;:!?``. A phrase is excluded if
    a longer frequent phrase accounts for at least ``nested_percent`` percent of its occurrences.

    Each row has the ``group`` and its ``n_words``, the ``phrase`` and its count ``n_phrase``, the prefix and
    suffix counts ``n_left`` and ``n_right`` at the lowest-scoring split, and that split's ``score``: the Dice
    coefficient in millionths, rounded down. Ties go to the first split. Null and empty texts have no words,
    duplicate rows are each counted, and texts of any length are processed in chunks.
    """
    vocabulary, phrases = count_phrases(docs, group, max_words, min_count, limits)
    words = vocabulary.filter(f"n >= {min_count:d}").selectExpr(
        "array(word_id) AS part", "n", "group", "word"
    )
    frequent_ngrams = words.unionByName(
        phrases.withColumnRenamed("ids", "part"), allowMissingColumns=True
    )
    by_subphrase = (
        _explode_subphrases(phrases)
        .filter("length > 1")
        .groupBy(F.col("part").alias("ids"))
    )
    non_nested = phrases.join(
        by_subphrase.agg(F.max("n_phrase").alias("n_longer")), "ids", "left"
    ).filter(f"n_longer IS NULL OR 100BD * n_longer < {nested_percent:d}BD * n")
    splits = f"""zip_with(lefts, rights, (head, rest) -> struct(
        ({2 * SCORE_SCALE}BD * n_phrase) div (0BD + head.n + rest.n) AS score,
        head.length AS cut, head.n AS n_left, rest.n AS n_right))"""
    agg_exprs = (
        "max(group) AS group",
        "sort_array(collect_list(struct(start, word)) FILTER (WHERE length = 1)) AS words",
        "sort_array(collect_list(struct(length, n)) FILTER (WHERE start = 0)) AS lefts",
        "sort_array(collect_list(struct(start, n)) FILTER (WHERE start + length = size(ids))) AS rights",
    )
    scored = (
        join_lookup(_explode_subphrases(non_nested), frequent_ngrams, ["part"], "inner")
        .groupBy("ids", "n_phrase")
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "group",
            "array_join(words.word, ' ') AS phrase",
            "n_phrase",
            f"array_min({splits}) AS cut",
        )
    )
    group_totals = vocabulary.groupBy("group").agg(F.sum("n").alias("n_words"))
    return join_lookup(scored, group_totals, ["group"], "inner").select(
        "group",
        "n_words",
        "phrase",
        "n_phrase",
        "cut.n_left",
        "cut.n_right",
        "cut.score",
    )


def top_collocations(collocations: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` collocations per group, with a 1-based ``rank``.

    Rows are ordered by score descending, then count descending, then the phrase's UTF-8 bytes. Each group is
    first hashed into one bucket per task, and the per-bucket top-N lists are merged by tree reduction.
    """
    order = [F.desc("score"), F.desc("n_phrase"), "phrase"]
    n_buckets = task_count(collocations.sparkSession)
    candidates = collocations.withColumn(
        "lane", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
    )
    while n_buckets > 1:
        candidates = top_n_per_group(candidates, ["group", "lane"], order, limit)
        candidates = candidates.withColumn(
            "lane", F.expr(f"lane div {_LISTS_PER_TASK}")
        )
        n_buckets = -(-n_buckets // _LISTS_PER_TASK)
    ranked = top_n_per_group(candidates, ["group"], order, limit)
    return ranked.select(
        *collocations.columns, F.col("position").cast("long").alias("rank")
    )
