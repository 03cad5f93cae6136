"""Chainmill: loading, decoding and analysing EVM chain data with Spark."""

__version__ = "0.1.0"
