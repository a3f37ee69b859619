"""Machine learning jobs: prediction, forecasting, segmentation, topic modelling and effect estimation."""
