"""Hard negatives for contrastive training: rows of another label that are almost as close as a positive.

Anchors that point in similar directions form a cluster and share one list of
candidates. A candidate's angle to the cluster's centre, less the widest angle of
any member, bounds its score with every member. The list is sorted by that
bound once. Each member walks it from the top and stops as soon as the bound
proves that nothing further down can change its result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.vectors import Best, matrix, over_tiles, products, whole_numbers
from ledgermatch.session import stage

#: Clusters of anchors, and the anchors that their centres are fitted on (those with the least id hashes).
CLUSTERS, SAMPLE = 32, 4096
#: Candidates that a cluster's members read at once.
STEP = 1024


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's length, and the line scaled to length 1 (zeros stay)."""
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, vectors / np.maximum(lengths, 1e-300)[:, None]


def cluster_centres(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 10) -> np.ndarray:
    """Directions that the vectors gather around."""
    _, points = _directions(vectors)
    centres = points[np.linspace(0, len(points) - 1, min(clusters, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        lengths, moved = _directions(sums)
        centres = np.where(lengths[:, None] > 0, moved, centres)
    return centres


def walk(
    anchors: np.ndarray, rows: np.ndarray, centres: np.ndarray,
    needed: Callable[[np.ndarray], np.ndarray], read: Callable[[np.ndarray, np.ndarray, np.ndarray], None],
) -> int:
    """Has every anchor read its cluster's list until nothing further can matter.

    ``needed`` gives the least score that could still change the result of each
    given anchor. ``read`` takes anchors, rows and their scores. Returns how many
    scores were computed.
    """
    lengths, directions = _directions(anchors)
    row_lengths, row_directions = _directions(rows)
    cosines = directions @ centres.T
    angle = lambda cosine: np.arccos(np.clip(cosine, -1, 1))
    computed = 0
    for cluster in np.unique(cosines.argmax(axis=1)):
        members = np.flatnonzero(cosines.argmax(axis=1) == cluster)
        # Anchors of length 0 score 0 with every row and so widen nothing.
        widest = angle(cosines[members, cluster])[lengths[members] > 0].max(initial=0)
        apart = angle(row_directions @ centres[cluster]) - widest
        # The margin outweighs rounding errors of the angles.
        bounds = row_lengths * (np.cos(np.maximum(apart, 0)) + 1e-6)
        order = np.argsort(-bounds)
        for start in range(0, len(order), STEP):
            members = members[lengths[members] * bounds[order[start]] >= needed(members)]
            if not len(members):
                break
            part = order[start : start + STEP]
            read(members, part, products(anchors[members], rows[part]))
            computed += len(members) * len(part)
    return computed


def find_positives(anchors: pa.Table, shard: pa.Table, width: int, centres: np.ndarray, k: int) -> pa.Table:
    """The ``k`` best rows of an anchor's own label, within a shard."""
    own, ids = anchors["id"].to_numpy(), shard["id"].to_numpy()
    label, labels = anchors["label"].to_numpy(), shard["label"].to_numpy()
    best = Best(len(own), k)

    def read(members: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
        fits = (label[members][:, None] == labels[part]) & (own[members][:, None] != ids[part])
        hit, row = np.nonzero(fits & (scores >= best.needed[members][:, None]))
        best.add(members[hit], scores[hit, row], ids[part[row]])

    walk(matrix(anchors["v"], width), matrix(shard["v"], width), centres, lambda members: best.needed[members], read)
    return pa.table({"anchor_id": pa.array(own), "finds": best.lists()})


def find_negatives(
    anchors: pa.Table, shard: pa.Table, width: int, centres: np.ndarray, k: int, low: int, high: int
) -> pa.Table:
    """For each positive of an anchor the ``k`` best rows of other labels, within a shard, that score
    from ``low`` to ``high`` percent of it."""
    own, ids = anchors["id"].to_numpy(), shard["id"].to_numpy()
    label, labels = anchors["label"].to_numpy(), shard["label"].to_numpy()
    positives = anchors["positives"].combine_chunks()
    anchor = np.repeat(np.arange(len(own)), np.diff(positives.offsets.to_numpy()))
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    loss, ident = (positives.flatten().field(c).to_numpy() for c in ("loss", "id"))
    slots = place.max(initial=0) + 1
    # Slots without a positive accept nothing.
    least, most = np.full((len(own), slots), np.inf), np.full((len(own), slots), -np.inf)
    least[anchor, place], most[anchor, place] = -(loss * low // 100), -loss * high // 100
    least[least > most] = np.inf
    best = Best(len(own) * slots, k)

    def needed(members: np.ndarray) -> np.ndarray:
        return np.maximum(least, best.needed.reshape(least.shape))[members]

    def read(members: np.ndarray, part: np.ndarray, scores: np.ndarray) -> None:
        from_, to = needed(members), most[members]
        fits = (label[members][:, None] != labels[part]) & (scores <= to.max(axis=1)[:, None])
        hit, row = np.nonzero(fits & (scores >= from_.min(axis=1)[:, None]))
        score = scores[hit, row]
        found, slot = np.nonzero((score[:, None] >= from_[hit]) & (score[:, None] <= to[hit]))
        best.add(members[hit[found]] * slots + slot, score[found], ids[part[row[found]]])

    walk(matrix(anchors["v"], width), matrix(shard["v"], width), centres, lambda members: needed(members).min(axis=1), read)
    return pa.table({
        "anchor_id": pa.array(own[anchor]), "place": pa.array(place), "positive_id": pa.array(ident),
        "positive_score": pa.array(-loss), "finds": best.lists().take(pa.array(anchor * slots + place)),
    })


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """Hard negatives for each anchor and each of its closest ``positives``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. ``is_anchor`` picks the anchors. A component counts as
    ``floor(scale * x)``, and a score is the inner product with the anchor. An
    anchor's positives are the other rows of its label with the highest scores. The
    negatives of a positive are the first rows of other labels that score from
    ``low`` to ``high`` percent of it. Equal scores go by the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or a label, and vectors that are null or hold a null or
    non-finite component, take no part. Components beyond 2^19 after scaling are
    cut to it. Shorter vectors count as if they ended in zeros. Rows that repeat
    an id are candidates of their own, but never for that id's anchor; as
    anchors they are one, with the least label and vector. Anchors without a
    positive, and positives without a fitting negative, give no result.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
        whole_numbers("embedding", scale).alias("v"), is_anchor.alias("is_anchor"),
    ).dropna(subset=["id", "label", "v"])
    rows = stage(usable, "hard_negatives", "vectors")
    one = F.min(F.struct("label", "v")).alias("one")
    anchors = rows.where("is_anchor").groupBy("id").agg(one).select("id", "one.label", "one.v")
    sample = anchors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
    width = max((len(v) for v in sample["v"]), default=0)
    centres = cluster_centres(matrix(sample["v"], width)) if len(sample) else np.zeros((1, width))

    def fitted(width: int) -> np.ndarray:
        return np.pad(centres, ((0, 0), (0, width - centres.shape[1])))

    rows = rows.drop("is_anchor")
    closest = over_tiles(
        anchors, rows, lambda a, s, width: find_positives(a, s, width, fitted(width), positives), ["anchor_id"], positives
    )
    with_positives = anchors.join(closest.select(F.col("anchor_id").alias("id"), F.col("finds").alias("positives")), "id")
    found = over_tiles(
        stage(with_positives, "hard_negatives", "positives"), rows,
        lambda a, s, width: find_negatives(a, s, width, fitted(width), negatives, low, high),
        ["anchor_id", "place", "positive_id", "positive_score"], negatives,
    )
    return found.select("anchor_id", "positive_id", "positive_score", F.posexplode("finds").alias("at", "found")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("negative_id"),
        "positive_score", (-F.col("found.loss")).alias("negative_score"),
    )
