"""Co-occurrence graph of dictionary terms in reviews.

Each node is a (term, band) pair, encoded as an ID so that aggregation and iteration use integers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode,
    expr,
    first,
    get,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
)

from review_aspects.functions.arrays import evaluate_once
from review_aspects.functions.bands import BAND_NAMES
from review_aspects.operators.lexicon import Lexicon
from review_aspects.operators.matching import build_term_matcher
from review_aspects.session import checkpoint, persisted

MAX_BROADCAST_NODES = 1_000_000
_ITERATIONS_PER_CHECKPOINT = 5


def compute_term_centrality(
    reviews: DataFrame, lexicon: Lexicon, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute degree (``neighbours``) and PageRank (``centrality``) per band and connected term.

    An edge's weight is the number of reviews in the band that contain both terms.
    """
    terms = checkpoint(
        lexicon.terms().withColumn("term_no", monotonically_increasing_id())
    )
    bands = lit(list(BAND_NAMES))
    band_no = array_position(bands, col("band")) - 1
    comments = reviews.select(band_no.alias("band_no"), "comment")
    matched = build_term_matcher(terms, col("term_no")).tag(
        comments, "comment", "terms"
    )
    ranks = _page_rank(checkpoint(_build_edges(matched)), iterations, damping)
    ranks = ranks.withColumn("term_no", expr(f"node div {len(BAND_NAMES)}"))
    band = get(bands, _decode_band_no()).alias("band")
    return ranks.join(terms, "term_no").select(band, "term", "neighbours", "centrality")


def _encode_node_id(term_no_col: str) -> Column:
    return col(term_no_col) * len(BAND_NAMES) + col("band_no")


def _decode_band_no() -> Column:
    return (col("node") % len(BAND_NAMES)).cast("int")


def _build_edges(matched: DataFrame) -> DataFrame:
    """Build the ``node, neighbour, weight`` edge list, with each edge in both directions.

    Reviews are grouped by term set before pairs are generated, and weights are partially aggregated
    before the shuffle. The dictionaries bound both the edges per review and the size of the graph.
    """
    later_terms = F.slice("terms", col("place") + 2, size("terms"))
    return (
        matched.select("band_no", evaluate_once(sort_array("terms")).alias("terms"))
        .filter(size("terms") > 1)
        .groupBy("band_no", "terms")
        .count()
        .select("*", posexplode_outer("terms").alias("place", "first"))
        .withColumn("second", explode(later_terms))
        .groupBy(
            _encode_node_id("first").alias("a"), _encode_node_id("second").alias("b")
        )
        .agg(F.sum("count").alias("weight"))
        .selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", "weight")
    )


def _page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Run weighted PageRank over cached edges, shuffling only per-node sums in each iteration.

    Edges are symmetric, so summing a node's incoming edges also gives its total outgoing weight.
    """
    node_aggs = [count("*").alias("neighbours"), F.sum("weight").alias("total_weight")]
    nodes = checkpoint(edges.groupBy("node").agg(*node_aggs))
    band_sizes = dict(nodes.groupBy(_decode_band_no()).count().collect())
    if sum(band_sizes.values()) <= MAX_BROADCAST_NODES:
        join_hint = "broadcast"
    else:
        join_hint = "shuffle_hash"
        edges = edges.repartition("node")

    uniform_rank = get(
        lit([1 / band_sizes.get(n, 1) for n in range(len(BAND_NAMES))]),
        _decode_band_no(),
    )
    contribution = col("centrality") * col("weight") / col("total_weight")
    centrality = (
        first(uniform_rank) * (1 - damping) + F.sum(contribution) * damping
    ).alias("centrality")
    dst_node = col("neighbour").alias("node")
    ranks = nodes.withColumn("centrality", uniform_rank)
    with persisted(edges):
        for remaining in reversed(range(iterations)):
            messages = edges.join(ranks.hint(join_hint), "node")
            ranks = messages.groupBy(dst_node).agg(*node_aggs, centrality)
            if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                ranks = checkpoint(ranks)
    return ranks
