"""Utilities for locating tokenizer files and broadcasting them to executors."""

import hashlib
import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession

MAX_VOCABULARY_BYTES = 64 << 20

# Caches the object most recently built from a vocabulary, for reuse by later tasks on this Python worker.
_build_cache: dict[tuple[Callable, str], object] = {}


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


class BroadcastVocabulary[Built]:
    """A size-checked vocabulary file, read on the driver and broadcast so executors need no local copy."""

    def __init__(self, spark: SparkSession, path: str, build: Callable[[bytes], Built]):
        if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to be a vocabulary.")
        content = Path(path).read_bytes()
        self._content = spark.sparkContext.broadcast(content)
        self._build = build
        self._digest = hashlib.sha256(content).hexdigest()

    def load(self) -> Built:
        """Return the result of calling ``build`` on the file content, cached per Python worker."""
        key = self._build, self._digest
        if key not in _build_cache:
            _build_cache.clear()
            _build_cache[key] = self._build(self._content.value)
        return _build_cache[key]
