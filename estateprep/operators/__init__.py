"""DataFrame operators: joins, statistics, imputation, splits and scaling."""
