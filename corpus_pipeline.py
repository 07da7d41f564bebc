"""Convert raw documents into packed training sequences using the five stages of ``tillstar.llm.pipeline``."""

from tillstar.llm.pipeline import (
    STAGES,
    filter_by_language,
    pack_sequences,
    redact_personal_data,
    remove_copies,
    remove_near_copies,
    run,
)

__all__ = [
    "STAGES",
    "filter_by_language",
    "pack_sequences",
    "redact_personal_data",
    "remove_copies",
    "remove_near_copies",
    "run",
]
