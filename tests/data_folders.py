"""Where the tests find their tables."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """A data folder, such as sf0.01 or odd, inside the one that TEST_DATA_DIR names."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
