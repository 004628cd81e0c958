"""Ebullition: methane emitted as bubbles rather than by steady diffusion."""
