"""Structured Streaming jobs that read Parquet files from a landing folder.

Each job takes `landing`, the source folder, and `every`, a trigger interval such as "1 hour". Without
`every` it processes the available files and stops. Without `landing` it replays the stored table instead.

Rows can arrive months late and must not be dropped, so no job sets a watermark. State is kept in
RocksDB and backed by the checkpoint, so it can exceed executor memory and survive executor loss.
"""
