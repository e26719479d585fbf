"""Machine learning on the warehouse: prediction, imputation, anomaly detection, clustering and record linkage."""
