"""Statistical models of miners, subnets and entities, all fitted on the full dataset."""
