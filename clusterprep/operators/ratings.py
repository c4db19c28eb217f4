"""Learning from star ratings: which rating words suggest, and taste factors.

Both models are stored as Parquet tables and hold one row per word, reviewer or
product, so neither has to fit into one machine's memory.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterprep.functions.reviews import finite_rating
from clusterprep.functions.text import tokens
from clusterprep.storage import checkpointed

# Star ratings are few; each takes a column of the word model.
MAX_RATINGS = 100


def learn_word_ratings(reviews: DataFrame, path: str) -> None:
    """Learn how strongly each word suggests each rating (multinomial naive Bayes).

    Reviews without a text or a finite rating are left out. Writes
    ``<path>/ratings`` (``overall, prior``: the logarithm of the rating's share
    of the reviews) and ``<path>/words`` (``word, weights``: for each rating in
    ascending order, the logarithm of the word's smoothed share of its words).
    """
    known = reviews.where(F.col("reviewText").isNotNull() & finite_rating())
    sizes = known.groupBy("overall").agg(F.count(F.lit(1)).alias("n")).limit(MAX_RATINGS + 1).collect()
    if not 0 < len(sizes) <= MAX_RATINGS:
        raise ValueError(f"between 1 and {MAX_RATINGS} distinct ratings are needed to learn from")
    sizes = sorted((r["overall"], r["n"]) for r in sizes)
    total = sum(n for _, n in sizes)
    known.sparkSession.createDataFrame(sizes, "overall double, n bigint") \
        .select("overall", F.log(F.col("n") / F.lit(total)).alias("prior")) \
        .coalesce(1).write.mode("errorifexists").parquet(f"{path}/ratings")

    columns = [f"n{i}" for i in range(len(sizes))]
    counts = checkpointed(known.select("overall", F.explode(tokens("reviewText")).alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("overall") == r).alias(c) for c, (r, _) in zip(columns, sizes)]))
    totals = counts.agg(F.count(F.lit(1)).alias("words"), *[F.sum(c).alias(c) for c in columns]).first()
    weights = [F.log((F.col(c) + 1) / F.lit(float((totals[c] or 0) + totals["words"]))) for c in columns]
    counts.select("word", F.array(*weights).alias("weights")).write.mode("errorifexists").parquet(f"{path}/words")


def predict_ratings(reviews: DataFrame, path: str, key: str = "line_id") -> DataFrame:
    """``key, overall, predicted, score``: the rating that each text suggests, by the model in ``path``.

    ``key`` must be unique. Reviews without a text are left out. Words that the
    model does not know change nothing; at equal scores the lower rating wins.
    The words of a text are joined to the model and summed within the tasks
    first, so a very long text or a very common word is no burden to one task.
    """
    spark = reviews.sparkSession
    ratings = spark.read.parquet(f"{path}/ratings").orderBy("overall").collect()
    words = (reviews.where(F.col("reviewText").isNotNull())
             .select(key, "overall", F.explode_outer(tokens("reviewText")).alias("word"))
             .join(spark.read.parquet(f"{path}/words"), "word", "left"))
    sums = words.groupBy(key, "overall").agg(
        *[F.sum(F.get("weights", F.lit(i))).alias(f"s{i}") for i in range(len(ratings))])
    scores = F.array(*[F.coalesce(f"s{i}", F.lit(0.0)) + F.lit(r["prior"]) for i, r in enumerate(ratings)])
    values = F.array(*[F.lit(r["overall"]) for r in ratings])
    return sums.select(key, "overall", scores.alias("scores")) \
        .select(key, "overall", "scores", F.array_max("scores").alias("score")) \
        .select(key, "overall", F.element_at(values, F.array_position("scores", F.col("score")).cast("int"))
                .alias("predicted"), "score")


def _numbered(codes: DataFrame, name: str) -> DataFrame:
    """``code`` and an int ``name`` from 0 without gaps, given without a global sort.

    Rows are counted per partition first; a partition's numbers begin where the
    one before it ends.
    """
    codes = checkpointed(codes)
    placed = codes.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("begin")).orderBy("part").collect()
    starts, total = [], 0
    for r in sizes:
        starts.append((r["part"], total - r["begin"]))
        total += r["n"]
    if total > 2 ** 31:
        raise ValueError(f"{total} codes cannot be numbered with 32 bits")
    starts = codes.sparkSession.createDataFrame(starts, "part int, shift bigint")
    return placed.join(F.broadcast(starts), "part") \
        .select(*codes.columns, (F.col("at") + F.col("shift")).cast("int").alias(name))


def rating_factors(reviews: DataFrame, rank: int = 10, penalty: float = 0.1, max_iter: int = 10,
                   blocks: int = 10, seed: int = 42) -> DataFrame:
    """Taste factors of reviewers and products: ``kind, code, ratings, factors``.

    The product of a reviewer's and a product's factors estimates the rating
    (alternating least squares, each side's penalty growing with its number of
    ratings). Reviews without a reviewer, product or finite rating are left out;
    repeated ones count each time. ``blocks`` is the number of tasks that share
    the work of a step.
    """
    known = reviews.where(finite_rating()).dropna(subset=["reviewerID", "asin"]).select("reviewerID", "asin", "overall")
    sides = {"reviewer": "reviewerID", "product": "asin"}
    numbers = {kind: checkpointed(_numbered(known.groupBy(F.col(c).alias("code")).agg(F.count(F.lit(1)).alias("ratings")), kind))
               for kind, c in sides.items()}
    for kind, c in sides.items():
        known = known.join(numbers[kind].select(F.col("code").alias(c), kind), c)
    model = ALS(rank=rank, regParam=penalty, maxIter=max_iter, seed=seed, numUserBlocks=blocks, numItemBlocks=blocks,
                userCol="reviewer", itemCol="product", ratingCol="overall").fit(checkpointed(known))

    def factors(kind: str, learned: DataFrame) -> DataFrame:
        return numbers[kind].join(learned, F.col(kind) == F.col("id")).select(
            F.lit(kind).alias("kind"), "code", "ratings", F.col("features").cast("array<double>").alias("factors"))
    return factors("reviewer", model.userFactors).unionByName(factors("product", model.itemFactors))
