import numpy as np


def find_component_min_ids(adjacency: np.ndarray, ids: list[int]) -> list[int]:
    """Return the smallest ID in each node's connected component.

    `adjacency` must be a symmetric boolean matrix.
    """
    labels = np.array(ids)
    while True:
        next_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (next_labels == labels).all():
            return labels.tolist()
        labels = next_labels
