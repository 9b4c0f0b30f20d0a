"""Readers for text folders, file trees and the Parquet tables that archive them."""
