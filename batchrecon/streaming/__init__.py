"""Restartable Structured Streaming loads and running totals.

The streams form a chain of exactly-once steps, each a file source read
with a checkpoint.  Statements go to Parquet file sinks, whose commit log means
readers see only committed files; coupons go to one folder per micro-batch, which
appears at once:

* uploads folder  -> ``coupon_stream``     -> parsed coupon lines (accepted and rejected)
* landing folder  -> ``decode_stream``     -> decoded statements (decoded once)
* decoded         -> ``extract_stream``    -> settlement lines and rejects

Running totals (per sale day, per pay day, per batch key) are kept by
``foreachBatch`` jobs that write each micro-batch's partial totals under
its batch id (so a replayed batch overwrites itself) and rebuild only the
result partitions the batch touched from all partials.  Nothing relies on a
watermark, so files arriving months late still count.
"""
