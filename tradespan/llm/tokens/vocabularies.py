"""Resolve vocabulary file paths. The files are read once on the driver and shipped with the tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Default file name for each format: tiktoken ranks, tokenizers JSON and SentencePiece model.
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` in the directory set by ``TOKENIZER_DIR``."""
    if path is not None:
        return Path(path)
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"pass the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {default_name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
