"""Per-chain configuration."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Chain:
    """The datasets and block range to ingest for one chain.

    ``safe_block_margin`` is the number of blocks to stay behind the head, so that a reorg does not
    invalidate stored data. ``wrapped_native`` is the contract whose deposits and withdrawals count
    as token transfers. ``head_block`` is the node's latest block, or None if the node is
    unreachable. ``earlier_end`` is the boundary between historical and recent blocks.
    """

    name: str
    datasets: tuple[str, ...] = ("blocks", "transactions", "logs")
    safe_block_margin: int = 100
    wrapped_native: bytes | None = None
    head_block: int | None = None
    earlier_end: int = 0

    @property
    def safe_end(self) -> int:
        """The exclusive upper bound of the blocks that are safe to load."""
        return (self.head_block or 0) - self.safe_block_margin


def with_heads(
    chains: Iterable[Chain], get_head: Callable[[str], int | None]
) -> list[Chain]:
    """Return the chains with ``head_block`` set to the latest block their nodes report."""
    return [replace(chain, head_block=get_head(chain.name)) for chain in chains]


def filter_reachable(chains: Iterable[Chain]) -> list[Chain]:
    """Return the chains whose node reports a head block, logging a warning for the rest."""
    reachable = []
    for chain in chains:
        if chain.head_block:
            reachable.append(chain)
        else:
            log.warning("skipping chain %s: its node reports no blocks", chain.name)
    return reachable


def get_wrapped_native_tokens(chains: Iterable[Chain]) -> dict[str, bytes]:
    """Map chain names to wrapped native token addresses, omitting chains without one."""
    return {
        chain.name: chain.wrapped_native for chain in chains if chain.wrapped_native
    }
