from martkit.cli import main

main()
