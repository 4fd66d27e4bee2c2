"""Tests for routing blocks of points through a bisecting k-means tree."""

import numpy as np

from clusterwatch.operators.bisecting import Node, Tree
from clusterwatch.operators.geometry import Centres, Layout
from clusterwatch.operators.points import Block


def test_block_on_one_side_of_split_is_routed_without_search_or_copy(monkeypatch):
    layout = Layout(1)
    mean = Centres(layout, np.array([[50.0]]))
    child_centres = Centres(layout, np.array([[0.0], [100.0]]))
    leaves = [Node(path, mean, 1, 1, 0.0) for path in "01"]
    tree = Tree([Node("", mean, 2, 2, 1.0, child_centres, [1, 2]), *leaves])
    right_block, spanning_block = (
        Block(np.column_stack([np.linspace(low, 100, 201), np.ones((201, 2))]))
        for low in (90, 0)
    )
    monkeypatch.delattr(Centres, "nearest")

    [(leaf, block)] = tree.split([1, 2], right_block)
    assert leaf == 2 and block is right_block
    assert {leaf: len(block) for leaf, block in tree.split([1, 2], spanning_block)} == {
        1: 101,
        2: 100,
    }
