"""Match supplier returns to their preceding receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    unix_date,
)

from dockledger.functions.times import day_of, hours_between
from dockledger.operators.columns import pick
from dockledger.reports.returns import RECEIPT_TRANSACTION_TYPE, RETURN
from dockledger.sources.catalog import SourceTables
from dockledger.streaming.job import StreamJob
from dockledger.streaming.tables import BATCH_ID

RETURN_WINDOW_DAYS = 30
NUM_SALTS = 16


class ReceiptReturnMatch(StreamJob):
    """A stream-stream join of receipts and returns, in which either side may arrive first.

    The join key is shipment line, period and salt, so a skewed line is spread over many tasks.
    Each receipt is stored once. Returns are rarer, so each is replicated across all salts of its own and
    the previous period, which joins it to every candidate receipt exactly once.
    """

    name = "receipt_return_match"
    arrival_column = "transaction_date"

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        within_days: int = RETURN_WINDOW_DAYS,
        salts: int = NUM_SALTS,
    ):
        super().__init__(spark, output)
        self.within_days = within_days
        self.salts = salts

    def transform(self, stream_df: DataFrame) -> DataFrame:
        join_keys = ["shipment_line_id", "period", "salt"]
        period = floor(unix_date(day_of("transaction_date")) / max(self.within_days, 1))
        valid_df = stream_df.dropna(subset=["shipment_line_id", "transaction_date"])
        receipts = (
            valid_df.filter(col("transaction_type") == RECEIPT_TRANSACTION_TYPE)
            .withColumns(
                {"period": period, "salt": pmod(F.hash("record_id"), self.salts)}
            )
            .transform(
                pick,
                *join_keys,
                receipt_record_id="record_id",
                received_at="transaction_date",
                received_qty="quantity",
            )
        )
        returns = (
            valid_df.filter(col("transaction_type") == RETURN)
            .withColumn("period", explode(array(period - 1, period)))
            .withColumn("salt", explode(sequence(lit(0), lit(self.salts - 1))))
            .transform(
                pick,
                *join_keys,
                "vendor_id",
                return_record_id="record_id",
                returned_at="transaction_date",
                returned_qty="quantity",
            )
        )
        hours_to_return = hours_between("received_at", "returned_at")
        return (
            returns.join(receipts, join_keys)
            .filter(hours_to_return.between(0, self.within_days * 24))
            .select(
                "return_record_id",
                "receipt_record_id",
                "shipment_line_id",
                "vendor_id",
                "received_at",
                "returned_at",
                "received_qty",
                "returned_qty",
                hours_to_return.alias("hours_to_return"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table("pairs").write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table("pairs").read().drop(BATCH_ID)


def stream_receipt_return_match(
    spark: SparkSession,
    data_dir: str,
    *,
    within_days: int = RETURN_WINDOW_DAYS,
    salts: int = NUM_SALTS,
    landing: str | None = None,
    every: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Match supplier returns to receipts from the preceding 30 days with a stream-stream join.

    Each line is joined in up to `salts` tasks per period. Do not change `salts` or `within_days` across restarts.
    """
    transactions = SourceTables(spark, data_dir)["rcv_transactions"]
    return ReceiptReturnMatch(spark, output, within_days, salts).run(
        transactions, landing, every
    )
