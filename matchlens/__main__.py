from matchlens.cli import main

main()
