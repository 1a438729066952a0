"""tablewise: review text mining, survey segmentation, loan scoring and flower
clustering as composable Spark DataFrame jobs."""

__version__ = "0.1.0"
