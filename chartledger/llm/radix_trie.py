"""A compressed radix (Patricia) trie over byte strings that supports removing whole subtrees."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np

# Approximate Python memory overhead of a node and its value, excluding the label bytes.
NODE_BYTES = 400


class _Node:
    """A trie node with its incoming edge `label`. Children are keyed by their label's first byte."""

    __slots__ = ("label", "children", "value")

    def __init__(
        self, label: bytes, children: dict[int, _Node] | None = None, value: Any = None
    ):
        self.label = label
        self.children = children or {}
        self.value = value


class RadixTrie:
    """Maps byte strings to values other than None, storing each shared prefix once."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.keys = 0
        self.size_bytes = 0

    def setdefault(self, key: bytes, value: Any) -> Any:
        """Return the value for `key`, inserting `value` first if the key is missing."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
                self.size_bytes += NODE_BYTES + len(child.label)
            elif not key.startswith(child.label, depth):
                self._split(child, _common_prefix_length(child.label, key[depth:]))
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
            self.keys += 1
        return node.value

    def items(self) -> Iterator[tuple[bytes, Any]]:
        """Iterate over all key-value pairs."""
        return _terminal_items(_walk(self._root, b""))

    def pop_last_subtree(self) -> tuple[bytes, list[tuple[bytes, Any]]]:
        """Remove the last subtree of the topmost branching node. Requires at least two keys.

        Returns the subtree's prefix, which is greater than every remaining key, and its items.
        """
        parent, prefix = self._root, b""
        if parent.value is None and len(parent.children) == 1:
            (parent,) = parent.children.values()
            prefix = parent.label
        subtree = parent.children.pop(max(parent.children))
        nodes = list(_walk(subtree, prefix))
        items = list(_terminal_items(nodes))
        self.keys -= len(items)
        self.size_bytes -= sum(NODE_BYTES + len(node.label) for _, node in nodes)
        if (
            parent is not self._root
            and parent.value is None
            and len(parent.children) == 1
        ):
            (child,) = parent.children.values()
            parent.label += child.label
            parent.children, parent.value = child.children, child.value
            self.size_bytes -= NODE_BYTES
        return prefix + subtree.label[:1], items

    def _split(self, node: _Node, length: int) -> None:
        """Split the label of `node` after `length` bytes, moving the suffix to a new child."""
        child = _Node(node.label[length:], node.children, node.value)
        node.label, node.children, node.value = (
            node.label[:length],
            {child.label[0]: child},
            None,
        )
        self.size_bytes += NODE_BYTES


def _walk(root: _Node, prefix: bytes) -> Iterator[tuple[bytes, _Node]]:
    """Yield `root` and its descendants with their full keys. Iterative, as tries can be deep."""
    stack = [(prefix, root)]
    while stack:
        parent_key, node = stack.pop()
        key = parent_key + node.label
        yield key, node
        stack.extend((key, child) for child in node.children.values())


def _terminal_items(nodes) -> Iterator[tuple[bytes, Any]]:
    return ((key, node.value) for key, node in nodes if node.value is not None)


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    is_mismatch = np.frombuffer(left, np.uint8, min_length) != np.frombuffer(
        right, np.uint8, min_length
    )
    first_mismatch = int(is_mismatch.argmax())
    return first_mismatch if is_mismatch[first_mismatch] else min_length
