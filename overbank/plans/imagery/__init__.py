"""Jobs that turn raw radar, optical and elevation scenes into layers, masks and patches."""
