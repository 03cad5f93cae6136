"""The TOML file that names the chains to follow and their nodes. See ``chains.example.toml``."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass
from pathlib import Path

from chainmill import datasets
from chainmill.sources.chains import Chain
from chainmill.sources.rpc import BATCH_SIZE, RpcClient

_CHAIN_SETTINGS = {
    "rpc_url",
    "batch_size",
    "datasets",
    "safe_block_margin",
    "wrapped_native",
}


@dataclass(frozen=True)
class Config:
    """The configured chains and an RPC client for each."""

    chains: list[Chain]
    clients: dict[str, RpcClient]


def _parse_chain(name: str, settings: dict) -> Chain:
    if unknown_keys := settings.keys() - _CHAIN_SETTINGS:
        raise ValueError(f"chain {name} has unknown settings {sorted(unknown_keys)}")
    if "rpc_url" not in settings:
        raise ValueError(f"chain {name} has no rpc_url")
    wrapped_native = bytes.fromhex(
        settings.get("wrapped_native", "").removeprefix("0x")
    )
    if len(wrapped_native) not in (0, 20):
        raise ValueError(f"wrapped_native of chain {name} is not an address")
    enabled_datasets = datasets.get_datasets(settings.get("datasets", Chain.datasets))
    return Chain(
        name,
        tuple(dataset.name for dataset in enabled_datasets),
        settings.get("safe_block_margin", Chain.safe_block_margin),
        wrapped_native or None,
    )


def read_config(path: str) -> Config:
    """Parse each ``[chains.<name>]`` section, using ``[defaults]`` for missing settings."""
    raw_config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    defaults = raw_config.get("defaults", {})
    sections = {
        name: defaults | overrides
        for name, overrides in raw_config.get("chains", {}).items()
    }
    return Config(
        [_parse_chain(name, settings) for name, settings in sections.items()],
        {
            name: RpcClient(settings["rpc_url"], settings.get("batch_size", BATCH_SIZE))
            for name, settings in sections.items()
        },
    )
