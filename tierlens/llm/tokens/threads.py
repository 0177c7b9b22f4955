"""Thread pool configuration for the tokenizers library."""

import os


def limit_threads(num_threads: int) -> None:
    """Limit tokenizer threads so that a worker does not use every core of a machine shared with other tasks.

    The library reads these settings from the environment, and sizes its thread pool on first use.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = str(num_threads > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(num_threads)
