"""Path resolution for tokenizer files."""

import os
from pathlib import Path


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of `filename` in `folder`, which defaults to the TOKENIZER_DIR environment variable.

    The file is only read on the submitting machine; tasks receive its contents by broadcast.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], filename)
