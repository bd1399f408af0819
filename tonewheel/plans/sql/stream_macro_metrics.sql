-- Once every score has arrived, the streamed metrics are the batch metrics.
SELECT * FROM {{macro_metrics}}
