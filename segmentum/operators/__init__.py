"""DataFrame -> DataFrame operators of the segmentation engine."""
