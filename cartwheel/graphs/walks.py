"""Random-walk scores over product-to-product transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.measures import is_type
from cartwheel.operators.clickstream import build_session_steps
from cartwheel.operators.skew import lookup, repeated_lookup
from cartwheel.schemas import PURCHASE
from cartwheel.session import checkpoint, checkpoint_as_table

_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    facts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute a PageRank ``score`` per product in a session, using transitions as weighted edges.

    Dangling nodes distribute their score evenly across all products. That mass is the score not
    propagated along an edge, one scalar per iteration, so it needs no extra edges.
    """
    product = F.col("product_id")
    previous = F.col("previous_product")
    source = F.when(previous != product, previous).alias("source")
    transitions = checkpoint_as_table(
        build_session_steps(facts).groupBy(source, product).count()
    )
    products = checkpoint(transitions.select(product).distinct())
    num_products = products.count()
    if not num_products:
        return products.withColumn("score", F.lit(0.0))

    out_degrees = transitions.groupBy("source").agg(F.sum("count").alias("outflow"))
    weight = (F.col("count") / F.col("outflow")).alias("share")
    edges = lookup(transitions, out_degrees, ["source"], "inner").select(
        "source", product, weight
    )
    # Zero-weight self-loops keep products with no incoming edges in every iteration.
    edges = checkpoint(edges.union(products.select(product, product, F.lit(0.0))))

    scores = products.withColumn("score", F.lit(1 / num_products))
    incoming_score = F.sum(F.col("score") * F.col("share")).alias("sum")
    with repeated_lookup(edges, "source") as join_on_source:
        for _ in range(iterations):
            scored_edges = join_on_source(
                scores.withColumnRenamed("product_id", "source")
            )
            contributions = checkpoint(
                scored_edges.groupBy(product).agg(incoming_score)
            )
            base_score = (
                1 - damping * contributions.agg(F.sum("sum")).first()[0]
            ) / num_products
            scores = contributions.select(
                product, (base_score + damping * F.col("sum")).alias("score")
            )
    return scores


def purchase_reach(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate the probability of a purchase within ``iterations`` steps of each visited product.

    Sessions are truncated after their first purchase. They define a Markov chain over products,
    with purchase and session end as absorbing states.
    """
    steps = build_session_steps(
        facts, "event_type", purchases=is_type(PURCHASE).cast("long")
    )
    is_purchase = F.coalesce(is_type(PURCHASE), F.lit(False)).alias("bought")
    transitions = checkpoint_as_table(
        steps.filter(F.col("purchases") == 0)
        .groupBy(
            "previous_product", F.col("product_id").alias("next_product"), is_purchase
        )
        .count()
    )
    incoming = transitions.filter("NOT bought").groupBy(
        F.col("next_product").alias("product_id")
    )
    visits = checkpoint_as_table(incoming.agg(F.sum("count").alias("visits")))

    # A purchase has value 1 regardless of its target product, so model it as a self-loop.
    product = F.col("product_id")
    count = F.col("count")
    edges = transitions.withColumnRenamed("previous_product", "product_id")
    edges = lookup(edges, visits, ["product_id"], "inner").select(
        product,
        F.when(F.col("bought"), product)
        .otherwise(F.col("next_product"))
        .alias("next_product"),
        "bought",
        (count / F.col("visits")).alias("share"),
    )
    edges = checkpoint(
        edges.union(visits.select(product, product, F.lit(False), F.lit(0.0)))
    )

    probabilities = visits.select(product, F.lit(0.0).alias("probability"))
    contribution = F.col("share") * F.when(F.col("bought"), 1.0).otherwise(
        F.col("probability")
    )
    with repeated_lookup(edges, "next_product") as join_on_next:
        for iteration in range(1, iterations + 1):
            joined = join_on_next(
                probabilities.withColumnRenamed("product_id", "next_product")
            )
            probabilities = joined.groupBy(product).agg(
                F.sum(contribution).alias("probability")
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                probabilities = checkpoint(probabilities)
    return visits.join(probabilities, "product_id")
