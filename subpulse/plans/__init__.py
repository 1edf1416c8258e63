"""Domain jobs: each module holds DataFrame operators and the (spark, data_dir) jobs built on them."""
