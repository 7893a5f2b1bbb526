"""Brute-force reference implementations of the frame decoder, graph jobs and model evaluation metrics."""

import struct
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np


def decode_frame(frame: bytes | None) -> tuple:
    """Decode a transfer frame into a status and its five fields."""
    null_fields = (None,) * 5
    if frame is None:
        return "null", *null_fields
    if len(frame) < 5 or frame[0]:
        return "bad_header", *null_fields
    if int.from_bytes(frame[1:5]) != 2:
        return "wrong_schema", *null_fields
    try:
        fields, remaining = list(struct.unpack("<d", frame[5:13])), frame[13:]
        for _ in range(4):
            varint_size = 1 + [byte < 0x80 for byte in remaining[:5]].index(True)
            length, is_negative = divmod(
                sum(
                    byte % 0x80 << 7 * index
                    for index, byte in enumerate(remaining[:varint_size])
                ),
                2,
            )
            if is_negative or varint_size + length > len(remaining):
                return "corrupt", *null_fields
            fields.append(remaining[varint_size : varint_size + length].decode())
            remaining = remaining[varint_size + length :]
    except (struct.error, ValueError):
        return "corrupt", *null_fields
    return "ok", *fields


def build_adjacency(edges: Iterable[tuple]) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
    return dict(adjacency)


def shortest_distances(adjacency: dict[str, set[str]], source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def strongly_connected_components(edges: list[tuple]) -> list[tuple]:
    """Return each node in a multi-node strongly connected component, with the component's minimum node name and size."""
    forward = build_adjacency(edges)
    backward = build_adjacency((dst, src) for src, dst in edges)
    component_by_node = {}
    for node in forward:
        if node not in component_by_node:
            component = (
                shortest_distances(forward, node).keys()
                & shortest_distances(backward, node).keys()
            )
            component_by_node.update(
                dict.fromkeys(component, (min(component), len(component)))
            )
    return [
        (node, component_id, size)
        for node, (component_id, size) in component_by_node.items()
        if size > 1
    ]


def connected_components(edges: list[tuple]) -> list[tuple]:
    return strongly_connected_components([*edges, *((dst, src) for src, dst in edges)])


def hops_from_nearest_source(edges: list[tuple], sources: set[str]) -> list[tuple]:
    adjacency = build_adjacency(edges)
    nearest_by_node = {}
    for source in sources:
        for node, distance in shortest_distances(adjacency, source).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (distance, source)), (distance, source)
            )
    return [(node, *nearest) for node, nearest in nearest_by_node.items()]


def propagate_taint(payments: list[tuple]) -> list[tuple]:
    """Return each tainted client with the time it was first tainted and the number of tainted payments it received.

    ``payments`` holds (ts, debtor, creditor, amount, is_fraud) tuples.
    """
    tainted_since, counts = {}, Counter()
    for ts, debtor, creditor, amount, is_fraud in sorted(
        payments, key=lambda payment: payment[0]
    ):
        if is_fraud or (amount >= 1000 and tainted_since.get(debtor, ts) < ts):
            tainted_since.setdefault(creditor, ts)
            counts[creditor] += 1
    return [(client, ts, counts[client]) for client, ts in tainted_since.items()]


def page_rank(weighted_edges: list[tuple]) -> dict[str, float]:
    nodes = sorted({node for edge in weighted_edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    src, dst = (
        np.array([node_index[edge[endpoint]] for edge in weighted_edges])
        for endpoint in (0, 1)
    )
    weights = np.array([edge[2] for edge in weighted_edges])
    out_weights = np.bincount(src, weights, len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            dst, scores[src] * weights / out_weights[src], len(nodes)
        )
        scores = 0.15 / len(nodes) + 0.85 * (
            scores[out_weights == 0].sum() / len(nodes) + contributions
        )
    return dict(zip(nodes, scores))


def modularity(edges: list[tuple], community_by_node: dict[str, str]) -> float:
    volumes = Counter(community_by_node[node] for edge in edges for node in edge)
    num_internal_edges = sum(
        community_by_node[src] == community_by_node[dst] for src, dst in edges
    )
    return num_internal_edges / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def roc_auc(predictions: list[tuple[float, bool]]) -> float:
    positives, negatives = (
        np.array([score for score, label in predictions if label == target])
        for target in (True, False)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


def segment_quality(clients: list[tuple]) -> tuple[float, float]:
    """Return the fraction of clients nearest to their own segment's centroid, and the within-segment variance ratio."""
    features = np.log1p(np.array([client[1:5] for client in clients], dtype=float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    _, segments = np.unique([client[5] for client in clients], return_inverse=True)
    centroids = np.array(
        [
            features[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    sq_errors = sq_distances[np.arange(len(features)), segments]
    return float((sq_errors <= sq_distances.min(axis=1) + 1e-12).mean()), float(
        sq_errors.sum() / (features**2).sum()
    )
