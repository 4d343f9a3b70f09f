"""Jobs that clean the extracts and build, publish and update the star schema."""
