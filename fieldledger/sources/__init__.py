"""Data sources for the programme's relations."""

from fieldledger.sources.relations import (
    FrameSource,
    ParquetSource,
    Source,
    SourceLike,
    open_source,
)

__all__ = ["FrameSource", "ParquetSource", "Source", "SourceLike", "open_source"]
