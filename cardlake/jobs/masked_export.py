"""Export masked transactions so BI users can count and track cards without seeing their numbers."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lpad, right, sha2, translate, unhex, when

from cardlake.functions.text import empty_as_null
from cardlake.storage.plain_folder import publish_parquet

_VISIBLE_CHARACTERS = 4
_PASSTHROUGH_COLUMNS = (
    "year",
    "month",
    "day",
    "time",
    "amount",
    "merchant_name",
    "merchant_city",
    "mcc",
)

# HMAC (RFC 2104) constants: the SHA-256 block size and the inner and outer pad bytes.
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def mask_card_number(card_number: Column) -> Column:
    """Mask all but the last four characters with `*`. Values of four or fewer are fully masked."""
    length = F.length(card_number)
    visible_length = when(length > _VISIBLE_CHARACTERS, _VISIBLE_CHARACTERS).otherwise(
        0
    )
    return lpad(right(card_number, visible_length), length, "*")


def tokenize_card_number(
    spark: SparkSession, card_number: Column, secret: str
) -> Column:
    """Return the card number's HMAC-SHA256, keyed by the SHA-256 of `secret`, encoded as letters.

    The key is passed as a one-row DataFrame; a literal would leak into query plans and event logs.
    """
    if not secret:
        raise ValueError("card tokens need a secret")
    key = hashlib.sha256(secret.encode()).digest().ljust(_BLOCK_BYTES, b"\0")

    def hash_with_key(pad: int, message: Column) -> Column:
        padded_key = pa.table({"padded_key": [bytes(byte ^ pad for byte in key)]})
        return sha2(concat(spark.createDataFrame(padded_key).scalar(), message), 256)

    inner_digest = unhex(hash_with_key(_INNER_PAD, card_number.cast("binary")))
    return translate(
        hash_with_key(_OUTER_PAD, inner_digest), "0123456789", "ghijklmnop"
    )


def export_masked(transactions: DataFrame, path: str, secret: str) -> DataFrame:
    """Overwrite the Parquet dataset at `path` with masked transactions and read it back."""
    card_number = empty_as_null(col("card_number"))
    masked = transactions.select(
        "delivery_id",
        "user_id",
        mask_card_number(card_number).alias("masked_card"),
        tokenize_card_number(transactions.sparkSession, card_number, secret).alias(
            "card_token"
        ),
        *_PASSTHROUGH_COLUMNS,
        "is_fraud",
    )
    return publish_parquet(masked, path, rebalance=False)
