"""Column-level helpers: strict time parsing, report dates, buckets and top-k."""

from skyledger.functions.dates import DEFAULT_AS_OF, as_date, cutoff, cutoff_date
from skyledger.functions.histograms import bucket_label, in_bucket, labelled_histogram, wide_histogram
from skyledger.functions.ranking import DEFAULT_K, top_k
from skyledger.functions.timetext import days_between, is_time_text, parse_time_text, seconds_between

__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_K",
    "as_date",
    "bucket_label",
    "cutoff",
    "cutoff_date",
    "days_between",
    "in_bucket",
    "is_time_text",
    "labelled_histogram",
    "parse_time_text",
    "seconds_between",
    "top_k",
    "wide_histogram",
]
