"""Models trained on Spark. Predictive models are evaluated on the latest year, which is held out from training."""
