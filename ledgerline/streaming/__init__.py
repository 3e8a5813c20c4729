"""Structured Streaming versions of the ingest, de-duplication and upsert jobs."""
from ledgerline.streaming.price_tails import PriceTails, upsert_price_tails

__all__ = [
    "PriceTails",
    "upsert_price_tails",
]
