"""Models trained on chain data. Feature engineering, training and scoring all run on Spark."""
