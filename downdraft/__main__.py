from downdraft.cli import main

main()
