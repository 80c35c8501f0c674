"""Statistical models that explain closure and impute missing catalog values."""
