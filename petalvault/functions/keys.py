"""AES-256 key handling that keeps key material out of query plans, logs and error messages."""

from __future__ import annotations

import hmac
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_BYTES = 32
# Maximum encryptions per key with random nonces, per NIST SP 800-38D, section 8.3.
TOKEN_BUDGET = 2**32
# Column that identifies which key in the key ring a row uses.
KEY_ID = "key_id"


class InvalidKeyError(ValueError):
    """The key is missing or is not an AES-256 key. The message never contains key material."""


class KeyBudgetExceededError(RuntimeError):
    """A load requires more tokens than the remaining budget of its keys allows."""


@dataclass(frozen=True)
class Key:
    """A validated AES-256 key. There is no default key, so a job without one fails to start."""

    material: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if not isinstance(self.material, bytes) or len(self.material) != KEY_BYTES:
            raise InvalidKeyError(f"a key must be exactly {KEY_BYTES} bytes")

    @classmethod
    def from_hex(cls, hex_key: str | None) -> Key:
        """Parse a key from 64 hexadecimal digits."""
        if not hex_key:
            raise InvalidKeyError("no key was given")
        try:
            material = bytes.fromhex(hex_key)
        except ValueError:
            raise InvalidKeyError(
                "a key must be written in hexadecimal digits"
            ) from None
        return cls(material)

    @property
    def fingerprint(self) -> str:
        """A non-reversible key identifier that is safe to store and log."""
        return hmac.digest(self.material, b"petalvault key fingerprint", "sha256")[
            :8
        ].hex()

    def column(self, spark: SparkSession) -> Column:
        """Return the key material as a column expression."""
        return _hidden(spark, self.material)


@dataclass(frozen=True)
class KeyRing:
    """Distinct keys in rotation order, each limited to ``budget`` tokens."""

    keys: Sequence[Key]
    budget: int = TOKEN_BUDGET

    def __post_init__(self) -> None:
        if len(set(to_key_list(self.keys))) < len(self.keys):
            raise InvalidKeyError("a key is in the ring twice")
        require_budget(self.budget)

    @property
    def ids(self) -> list[str]:
        """The fingerprints of the keys."""
        return [key.fingerprint for key in self.keys]

    def tokens_left(self, tokens_used: Mapping[str, int]) -> dict[str, int]:
        """Return each key's remaining budget. Both input and result are keyed by fingerprint."""
        return {
            key_id: max(self.budget - tokens_used.get(key_id, 0), 0)
            for key_id in self.ids
        }

    def number(self) -> Column:
        """Return the 1-based position of each row's ``key_id`` in the ring, or 0 if it is unknown.

        Rows with a null ``key_id`` predate key rotation, so they default to the first key.
        """
        return F.nvl(
            F.array_position(F.lit(self.ids), F.col(KEY_ID)).cast("int"), F.lit(1)
        )

    def column(self, spark: SparkSession) -> Column:
        """For each row, the key that it names. One that is not in the ring fails the job."""
        materials = _hidden(spark, b"".join(key.material for key in self.keys))
        row_material = F.substr(
            materials, (self.number() - 1) * KEY_BYTES + 1, F.lit(KEY_BYTES)
        )
        error_message = F.format_string("the key %s is not in the ring", KEY_ID)
        return F.when(self.number() > 0, row_material).otherwise(
            F.raise_error(error_message)
        )


Keys = Key | Sequence[Key] | KeyRing


def to_key_list(keys: Key | Sequence[Key]) -> list[Key]:
    """Normalize one or more keys to a validated, non-empty list."""
    key_list = [
        require_key(key) for key in (keys if isinstance(keys, list | tuple) else [keys])
    ]
    if not key_list:
        raise InvalidKeyError("no key was given")
    return key_list


def require_key(key: Key | None) -> Key:
    """Return ``key``, or raise if it is not a :class:`Key`."""
    if not isinstance(key, Key):
        raise InvalidKeyError("this job needs a Key")
    return key


def require_budget(budget: int) -> None:
    """Raise if ``budget`` is outside the safe range of tokens for a single key."""
    if not 0 < budget <= TOKEN_BUDGET:
        raise ValueError(f"a key's budget must be between 1 and {TOKEN_BUDGET} tokens")


def _hidden(spark: SparkSession, material: bytes) -> Column:
    """Wrap secret bytes in a scalar subquery to hide them from query plans.

    A literal would appear in ``explain`` output, event logs and analysis errors. A subquery over
    a single-row local relation is printed without its data and does not trigger a job.
    """
    return spark.sql("VALUES (:material)", {"material": material}).scalar()
