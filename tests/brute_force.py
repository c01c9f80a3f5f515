"""Single-machine reference implementations for testing the distributed algorithms."""

from collections.abc import Hashable, Iterable

import numpy as np


def great_circle_km(latitude_a, longitude_a, latitude_b, longitude_b):
    """Return the haversine distance in kilometers for scalars or arrays."""
    delta_lat = np.radians(latitude_b - latitude_a)
    delta_lon = np.radians(longitude_b - longitude_a)
    cos_product = np.cos(np.radians(latitude_a)) * np.cos(np.radians(latitude_b))
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                np.minimum(
                    np.sin(delta_lat / 2) ** 2
                    + cos_product * np.sin(delta_lon / 2) ** 2,
                    1,
                )
            )
        )
    )


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())
