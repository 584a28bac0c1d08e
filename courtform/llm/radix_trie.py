"""A compressed radix (Patricia) trie that tracks the minimum identifier for each byte string."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

# Memory overhead per insert for the nodes and identifier, excluding the key's own bytes.
_BYTES_PER_INSERT = 600


@dataclass
class Node:
    """A trie node with the ``label`` of its incoming edge. Nodes with ``members`` are terminal."""

    label: bytes
    children: dict[int, "Node"] = field(default_factory=dict)
    members: list[tuple] = field(default_factory=list)
    owner: tuple | None = None
    copies: int = 0


class MinIdRadixTrie:
    """A trie with one terminal node per distinct key, storing that key's minimum identifier."""

    def __init__(self):
        self._root = Node(b"")
        self.size = 0

    def insert(self, key: bytes, identifier: tuple, copies: int) -> None:
        node, offset = self._root, 0
        while offset < len(key):
            child = node.children.get(key[offset])
            if child is None:
                child = node.children[key[offset]] = Node(key[offset:])
                self.size += len(child.label)
            elif not key.startswith(child.label, offset):
                prefix = commonprefix(
                    [child.label, key[offset : offset + len(child.label)]]
                )
                child.label = child.label[len(prefix) :]
                child = node.children[key[offset]] = Node(
                    prefix, {child.label[0]: child}
                )
            node, offset = child, offset + len(child.label)
        node.members.append(identifier)
        node.owner = min(node.owner or identifier, identifier)
        node.copies += copies
        self.size += _BYTES_PER_INSERT

    def spill(self) -> Iterator[tuple[bytes, Node]]:
        """Drain the trie, yielding each key and its terminal node and freeing visited subtrees."""
        stack, self._root, self.size = [(b"", self._root)], Node(b""), 0
        while stack:
            prefix, node = stack.pop()
            key = prefix + node.label
            stack.extend((key, child) for child in node.children.values())
            if node.members:
                yield key, node
