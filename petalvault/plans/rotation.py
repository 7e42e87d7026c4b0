"""Key rotation: re-encrypt a stored table under a new key."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petalvault.functions.columns import named
from petalvault.functions.keys import (
    InvalidKeyError,
    Key,
    Keys,
    to_key_list,
    require_key,
)
from petalvault.operators.encryption import decrypt, encrypt, is_intact
from petalvault.operators.sizing import spread
from petalvault.sources.split import SplitResult, write_split

log = logging.getLogger(__name__)


def rotate(
    encrypted_df: DataFrame,
    columns: Sequence[str],
    old_keys: Keys,
    new_key: Key,
    output_dir: str,
) -> SplitResult:
    """Re-encrypt ``columns`` with ``new_key`` and write the result to ``output_dir``.

    Each cell may be encrypted with any of ``old_keys``. A row with a cell that none of them can
    decrypt is quarantined unchanged. Cells are decrypted and re-encrypted within one stage, so
    plaintext never reaches a shuffle, cache or file. The source table is only read, so an
    interrupted run is safe to retry.
    """
    if require_key(new_key) in to_key_list(old_keys):
        raise InvalidKeyError("the new key must differ from every old key")
    with_originals_df = spread(encrypted_df).withColumn(
        "_stored", F.struct(*map(named, columns))
    )
    reencrypted_df = encrypt(
        decrypt(with_originals_df, old_keys, columns), new_key, columns
    )
    output_exprs = {
        name: F.when(is_intact(), named(name)).otherwise(F.col("_stored")[name])
        for name in columns
    }
    split = write_split(
        reencrypted_df.withColumns(output_exprs),
        is_intact(),
        output_dir,
        encrypted_df.columns,
        encrypted_df.columns,
    )
    log.info("%d rows rotated, %d quarantined", split.n_accepted, split.n_quarantined)
    return split
