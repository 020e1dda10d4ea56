"""The library's Arrow-batched Python step.

Everything else runs as Spark built-ins. It depends only on the standard
library and pandas, and this module is registered to be pickled by value,
so Python workers run it without the package being installed on executors.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_keys(names: pd.Series) -> pd.Series:
    """Matching key of meter names: trimmed, NFC-normalised and fully case-folded."""
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).casefold()
    )
